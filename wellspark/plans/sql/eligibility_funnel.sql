SELECT
    operator_baid,
    CASE
        WHEN well_id IN (SELECT well_id FROM eligible_wells) THEN 'scored'
        WHEN formation IS NULL THEN 'no_formation'
        WHEN latitude IS NULL THEN 'no_location'
        WHEN recent_months < 3 THEN 'few_recent_reports'
        ELSE 'not_producing'
    END AS outcome,
    count(*) AS wells,
    sum(recent_boe_per_day::DECIMAL(24, 1))::DOUBLE AS boe_per_day
FROM build_wells
JOIN classify_formations USING (well_id)
JOIN well_window_averages USING (well_id)
JOIN well_metrics USING (well_id)
LEFT JOIN geocode_facilities USING (facility_id)
GROUP BY operator_baid, outcome
