WITH months AS (
    SELECT
        facility_id,
        12 * left(production_month, 4)::INTEGER + right(production_month, 2)::INTEGER AS x,
        if(produced > 0, emitted / produced, NULL) AS y
    FROM monthly_gas
)
SELECT
    facility_id,
    count(y) AS points,
    CASE
        WHEN points < 6 THEN NULL
        WHEN avg(y) > 0 THEN round((regr_slope(y, x) / avg(y))::DECIMAL(38, 12), 4)::DOUBLE
        ELSE 0
    END AS relative_slope,
    CASE
        WHEN relative_slope IS NULL THEN 'unknown'
        WHEN relative_slope < -0.01 THEN 'improving'
        WHEN relative_slope > 0.01 THEN 'worsening'
        ELSE 'stable'
    END AS tag
FROM months
GROUP BY facility_id
