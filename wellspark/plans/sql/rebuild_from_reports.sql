SELECT table_name, row_count, coalesce(total, 0)::DOUBLE AS check_total
FROM (
    SELECT 'facilities' AS table_name, count(*) AS row_count, fsum(latitude) AS total
    FROM assign_regions
    UNION ALL
    SELECT 'operators', count(*), fsum(total_oil_m3) FROM build_operators
    UNION ALL
    SELECT 'wells', count(*), fsum(total_gas_e3m3) FROM build_wells
    UNION ALL
    SELECT 'facility_emissions', count(*), fsum(total_emissions_volume)
    FROM build_facility_emissions
    UNION ALL
    SELECT 'gold_deal_screener', count(*), fsum(deal_score) FROM deal_screener
    UNION ALL
    SELECT 'summary_kpis', count(*), sum(wells_screened) FROM summary_kpis
    UNION ALL
    SELECT 'top_operators', count(*), sum(well_count) FROM top_operators
    UNION ALL
    SELECT 'top_formations', count(*), sum(well_count) FROM top_formations
    UNION ALL
    SELECT 'top_wells', count(*), fsum(deal_score) FROM top_wells
)
