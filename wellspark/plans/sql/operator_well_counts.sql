SELECT
    operator_baid,
    count(*) AS operator_well_count,
    CASE
        WHEN count(*) < 30 THEN 'Micro (<30)'
        WHEN count(*) < 100 THEN 'Small (30-99)'
        WHEN count(*) < 500 THEN 'Mid (100-499)'
        ELSE 'Large (500+)'
    END AS operator_size_bucket
FROM build_wells
WHERE operator_baid IS NOT NULL
GROUP BY operator_baid
