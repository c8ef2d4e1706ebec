WITH lines AS (
    SELECT
        well_id,
        regr_intercept(ln(boe_per_day), month_index) AS a,
        -regr_slope(ln(boe_per_day), month_index) AS d
    FROM well_boe_series
    GROUP BY well_id
    HAVING count(*) >= 6
)
SELECT
    well_id,
    count(*) AS points,
    exp(a) AS initial_rate,
    round(d::DECIMAL(38, 14), 6)::DOUBLE AS monthly_decline,
    round(sqrt(avg((ln(boe_per_day) - a + d * month_index) ** 2))::DECIMAL(38, 14), 6)::DOUBLE
        AS rmse_log,
    exp(a - d * (max(month_index) + 12)) AS rate_in_12_months
FROM lines
JOIN well_boe_series USING (well_id)
GROUP BY well_id, a, d
