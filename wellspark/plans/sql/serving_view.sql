SELECT
    well_id, facility_id, facility_name, operator_baid, operator_name, formation,
    field_display_name, pool_name, region, operator_size_bucket, latitude, longitude, cum_boe,
    recent_boe_per_day, liquids_cut, water_cut, production_trend_pct, netback_cad_per_boe,
    emissions_intensity, operator_well_count, deal_score
FROM deal_screener
