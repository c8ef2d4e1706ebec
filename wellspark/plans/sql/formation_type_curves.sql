SELECT
    formation,
    month_index,
    count(*) AS well_count,
    avg(boe_per_day) AS mean_rate,
    quantile_cont(boe_per_day, 0.1) AS p10,
    quantile_cont(boe_per_day, 0.5) AS p50,
    quantile_cont(boe_per_day, 0.9) AS p90
FROM new_well_months
GROUP BY ALL
