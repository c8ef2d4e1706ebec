WITH months AS (
    SELECT
        well_id,
        production_month,
        (production_month || '-01')::DATE AS first_day,
        sum(boe) AS boe,
        min(production_month) OVER (PARTITION BY well_id) > '2024-01' AS is_new_well
    FROM zero_filled_reports
    WHERE well_id IS NOT NULL AND copy_number = 1
    GROUP BY well_id, production_month
)
SELECT
    well_id,
    production_month,
    date_diff('month', min(first_day) OVER so_far, first_day)::INTEGER AS month_index,
    boe / 30.4 AS boe_per_day,
    (sum(boe) OVER so_far)::DOUBLE AS running_boe,
    is_new_well
FROM months
WHERE boe > 0
WINDOW so_far AS (PARTITION BY well_id ORDER BY production_month)
