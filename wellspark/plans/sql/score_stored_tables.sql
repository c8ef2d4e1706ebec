WITH listed AS (
    SELECT
        * REPLACE (
            if(isfinite(total_oil_m3), total_oil_m3, NULL) AS total_oil_m3,
            if(isfinite(total_gas_e3m3), total_gas_e3m3, NULL) AS total_gas_e3m3,
            if(isfinite(total_condensate_m3), total_condensate_m3, NULL) AS total_condensate_m3,
            if(isfinite(total_water_m3), total_water_m3, NULL) AS total_water_m3
        ),
        nullif(count(operator_baid) OVER (PARTITION BY operator_baid), 0) AS operator_well_count
    FROM wells
), intensities AS (
    SELECT facility_id, avg(total_emissions_volume / production_volume) AS emissions_intensity
    FROM facility_emissions
    WHERE isfinite(total_emissions_volume) AND isfinite(production_volume) AND production_volume > 0
    GROUP BY facility_id
)
SELECT
    well_id, facility_id, well.facility_name, well.operator_baid, well.operator_name,
    field_display_name, pool_name, area_name, formation, first_production_month,
    last_production_month, active_months, latitude, longitude, region, facility_type,
    total_oil_m3, total_gas_e3m3, total_condensate_m3, total_water_m3,
    round((
        list_sum([total_oil_m3, total_condensate_m3, 0]) * 6.293
            + coalesce(total_gas_e3m3, 0) * 5.886
    )::DECIMAL(38, 8), 1)::DOUBLE AS cum_boe,
    recent_oil_m3, recent_gas_e3m3, recent_cond_m3, recent_water_m3, recent_boe_monthly,
    recent_boe_per_day, liquids_cut, water_cut, production_trend_pct, emissions_intensity,
    operator_well_count,
    CASE
        WHEN operator_well_count < 30 THEN 'Micro (<30)'
        WHEN operator_well_count < 100 THEN 'Small (30-99)'
        WHEN operator_well_count < 500 THEN 'Mid (100-499)'
        ELSE 'Large (500+)'
    END AS operator_size_bucket,
    netback_cad_per_boe,
    round((
        35 * percent_rank() OVER (ORDER BY liquids_cut)
        + 20 * percent_rank() OVER (ORDER BY recent_boe_per_day)
        + 20 * percent_rank() OVER (ORDER BY netback_cad_per_boe)
        + 25 * CASE
            WHEN operator_well_count < 30 THEN if(production_trend_pct < -0.1, 1, 0.65)
            WHEN operator_well_count < 100 THEN if(production_trend_pct < -0.1, 0.55, 0.35)
            ELSE if(production_trend_pct < -0.1, 0.2, 0.05)
        END
    )::DECIMAL(18, 11), 1)::DOUBLE AS deal_score
FROM listed AS well
JOIN facilities USING (facility_id)
JOIN well_window_averages USING (well_id)
JOIN window_volumes USING (well_id)
JOIN well_metrics USING (well_id)
LEFT JOIN intensities USING (facility_id)
WHERE formation IS NOT NULL AND isfinite(latitude) AND isfinite(longitude)
    AND recent_months >= 3 AND boe_divisor > 0
