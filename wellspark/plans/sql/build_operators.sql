WITH lines AS (
    SELECT
        *,
        ProductionMonth = max(ProductionMonth) OVER (PARTITION BY OperatorBAID) AS is_latest,
        CASE WHEN ActivityID = 'PROD' THEN product_family END AS produced
    FROM facility_lines
    WHERE OperatorBAID IS NOT NULL
)
SELECT
    OperatorBAID AS operator_baid,
    max(OperatorName) FILTER (is_latest) AS operator_name,
    count(DISTINCT ReportingFacilityID) AS facility_count,
    count(DISTINCT ProductionMonth) AS active_months,
    coalesce(sum(amount) FILTER (produced = 'gas'), 0)::DOUBLE AS total_gas_e3m3,
    coalesce(sum(amount) FILTER (produced = 'oil'), 0)::DOUBLE AS total_oil_m3,
    coalesce(sum(amount) FILTER (produced = 'condensate'), 0)::DOUBLE AS total_condensate_m3,
    coalesce(sum(amount) FILTER (produced = 'water'), 0)::DOUBLE AS total_water_m3
FROM lines
GROUP BY ALL
