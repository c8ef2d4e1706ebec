WITH months AS (
    SELECT production_month, (sum(flared) / sum(produced))::DECIMAL(38, 14) AS intensity
    FROM monthly_gas
    GROUP BY production_month
    HAVING sum(produced) > 0
),
chosen AS (
    SELECT
        min(production_month) AS baseline_month,
        first(production_month ORDER BY intensity DESC, production_month) AS worst_month
    FROM months
),
flaring AS (
    SELECT
        facility_id,
        baseline_month,
        worst_month,
        sum(if(production_month = baseline_month, flared, 0)) AS baseline,
        sum(if(production_month = worst_month, flared, 0)) AS worst
    FROM monthly_gas
    JOIN chosen ON production_month IN (baseline_month, worst_month)
    GROUP BY ALL
)
SELECT
    facility_id,
    latitude,
    longitude,
    baseline_month,
    worst_month,
    baseline::DOUBLE AS baseline_flare,
    worst::DOUBLE AS worst_flare,
    round(worst - baseline, 3)::DOUBLE AS flare_increase
FROM flaring
LEFT JOIN geocode_facilities USING (facility_id)
