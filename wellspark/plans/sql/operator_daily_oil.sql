WITH monthly AS (
    SELECT OperatorName, ProductionMonth, 6.2898 * sum(amount) AS barrels
    FROM facility_lines
    WHERE ActivityID = 'PROD' AND product_family = 'oil'
    GROUP BY ALL
)
SELECT
    OperatorName,
    round((sum(barrels) / sum(30.44))::DECIMAL(38, 10))::DOUBLE AS avg_bbl_per_day
FROM monthly
GROUP BY ALL
