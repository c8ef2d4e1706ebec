WITH totals AS (
    SELECT
        operator_baid,
        count(DISTINCT facility_id) AS facility_count,
        sum(produced)::DOUBLE AS total_prod,
        if(sum(produced) > 0, sum(produced), NULL) AS divisor,
        round((sum(flared) / divisor)::DECIMAL(38, 14), 6)::DOUBLE AS flare_intensity,
        round((sum(vented) / divisor)::DECIMAL(38, 14), 6)::DOUBLE AS vent_intensity,
        round((sum(emitted) / divisor)::DECIMAL(38, 14), 6)::DOUBLE AS emissions_intensity
    FROM monthly_gas
    JOIN build_facilities USING (facility_id)
    GROUP BY operator_baid
)
SELECT
    operator_baid,
    operator_name,
    totals.* EXCLUDE (operator_baid, divisor),
    if(divisor > 0, rank() OVER (ORDER BY flare_intensity DESC NULLS LAST), NULL) AS flare_rank,
    if(divisor > 0, rank() OVER (ORDER BY vent_intensity DESC NULLS LAST), NULL) AS vent_rank
FROM totals
JOIN build_operators USING (operator_baid)
