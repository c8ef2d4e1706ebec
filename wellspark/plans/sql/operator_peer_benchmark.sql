WITH filed AS (
    SELECT
        operator_baid,
        sum(if(production_month LIKE '2025%', boe, 0)) AS this_year,
        sum(if(production_month LIKE '2024%', boe, 0)) AS last_year,
        sum(ngl) AS ngl,
        sum(gas) AS gas
    FROM zero_filled_reports
    GROUP BY ALL
),
metrics AS (
    SELECT
        operator_baid,
        operator_size_bucket,
        unnest(['growth', 'ngl_yield', 'emissions_intensity', 'royalty_share']) AS metric,
        round(unnest([
            if(last_year > 0, this_year / last_year - 1, NULL),
            if(gas > 0, ngl / gas, NULL),
            emissions_intensity,
            if(gross_revenue > 0, royalty / gross_revenue, NULL)
        ])::DECIMAL(38, 12), 4)::DOUBLE AS metric_value
    FROM operator_well_counts
    LEFT JOIN filed USING (operator_baid)
    LEFT JOIN operator_emissions_scorecard USING (operator_baid)
    LEFT JOIN (SELECT * FROM royalty_statement WHERE level = 'operator') USING (operator_baid)
)
SELECT
    *,
    count(metric_value) OVER (PARTITION BY operator_size_bucket, metric) AS peer_count,
    CASE WHEN metric_value IS NOT NULL THEN percent_rank() OVER (
        PARTITION BY operator_size_bucket, metric, metric_value IS NULL ORDER BY metric_value
    ) END AS peer_rank
FROM metrics
