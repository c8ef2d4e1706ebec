SELECT
    well_id,
    formation,
    count(*) AS months,
    30.4 * sum(boe_per_day) AS actual_boe,
    30.4 * sum(p50) AS expected_boe,
    round((actual_boe / expected_boe)::DECIMAL(38, 12), 3)::DOUBLE AS performance,
    rank() OVER (PARTITION BY formation ORDER BY performance DESC) AS standing
FROM new_well_months
JOIN formation_type_curves USING (formation, month_index)
GROUP BY well_id, formation
