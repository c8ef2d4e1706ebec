WITH months AS (
    SELECT facility_id, production_month, sum(gas) AS gas, sum(ngl) AS ngl
    FROM zero_filled_reports
    WHERE facility_id IS NOT NULL AND gas > 0
    GROUP BY ALL
),
yields AS (
    SELECT
        facility_id,
        production_month,
        ngl / gas AS ngl_yield,
        count(*) OVER past AS baseline_months,
        if(baseline_months >= 3, sum(ngl) OVER past / sum(gas) OVER past, NULL) AS baseline_yield
    FROM months
    WINDOW past AS (
        PARTITION BY facility_id ORDER BY (production_month || '-01')::DATE
        RANGE BETWEEN INTERVAL 6 MONTH PRECEDING AND INTERVAL 1 MONTH PRECEDING
    )
)
SELECT
    *,
    CASE WHEN baseline_yield > 0
        THEN round((ngl_yield / baseline_yield - 1)::DECIMAL(38, 12), 3)::DOUBLE END AS drift,
    coalesce(abs(drift) > 0.25, false) AS alert
FROM yields
