WITH months AS (
    SELECT WellID AS well_id, ProductionMonth, max(OperatorBAID) AS operator_baid
    FROM ngl_volumes
    WHERE WellID IS NOT NULL AND OperatorBAID IS NOT NULL
    GROUP BY ALL
),
islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY well_id ORDER BY ProductionMonth)
            - row_number() OVER (PARTITION BY well_id, operator_baid ORDER BY ProductionMonth)
            AS island
    FROM months
)
SELECT
    well_id,
    min(ProductionMonth) AS from_month,
    max(ProductionMonth) AS to_month,
    operator_baid,
    lag(operator_baid) OVER (PARTITION BY well_id ORDER BY from_month) AS previous_operator_baid,
    count(*) AS months_reported,
    to_month = max(to_month) OVER (PARTITION BY well_id) AS is_current
FROM islands
GROUP BY well_id, operator_baid, island
