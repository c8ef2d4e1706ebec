SELECT
    well_id, facility_id, well.facility_name, well.operator_baid, well.operator_name,
    field_display_name, well.pool_name, area_name, formation, first_production_month,
    last_production_month, active_months, latitude, longitude, place.region, facility_type,
    total_oil_m3, total_gas_e3m3, total_condensate_m3, total_water_m3, cum_boe,
    recent_oil_m3, recent_gas_e3m3, recent_cond_m3, recent_water_m3, recent_boe_monthly,
    recent_boe_per_day, liquids_cut, water_cut, production_trend_pct, operator_well_count,
    coalesce(operator_size_bucket, 'Large (500+)') AS operator_size_bucket, netback_cad_per_boe
FROM build_wells AS well
JOIN classify_formations USING (well_id)
JOIN well_window_averages USING (well_id)
JOIN window_volumes USING (well_id)
JOIN well_metrics USING (well_id)
LEFT JOIN operator_well_counts USING (operator_baid)
JOIN assign_regions AS place USING (facility_id)
JOIN build_facilities USING (facility_id)
WHERE formation IS NOT NULL AND latitude IS NOT NULL AND recent_months >= 3 AND boe_divisor > 0
