SELECT
    production_month,
    product,
    count(royalty_rate) AS rated_rows,
    count(*) - count(royalty_rate) AS unrated_rows,
    min(royalty_rate) AS min_rate,
    avg(royalty_rate) AS avg_rate,
    max(royalty_rate) AS max_rate
FROM (
    SELECT 'oil' AS product, * FROM oil_royalty_rates
    UNION ALL
    SELECT 'gas' AS product, * FROM gas_royalty_rates
    UNION ALL
    SELECT 'propane' AS product, * FROM propane_royalty_rates
    UNION ALL
    SELECT 'butane' AS product, * FROM butane_royalty_rates
)
GROUP BY ALL
