-- Revenue, payout and effective rates of every well-month, under each oil price scenario.
WITH months AS (
    SELECT
        well_id,
        production_month,
        unnest([-30, -15, 0, 15, 30]) AS oil_change_pct,
        sum(liquids + pentane)::DOUBLE AS heavy,
        sum(COLUMNS(['gas', 'gigajoules', 'ethane', 'propane', 'butane']))::DOUBLE
    FROM zero_filled_reports
    WHERE well_id IS NOT NULL
    GROUP BY well_id, production_month
),
valued AS (
    SELECT
        *,
        heavy * oil_price + gigajoules * gas_price + propane * propane_price + butane * butane_price
            AS revenue,
        least(heavy + 0.6817 * propane + 0.7908 * butane - 194, 0) * 0.135 AS oil_discount,
        least(
            gas + 0.001 * ethane + 5.6146 * heavy + 0.003829 * propane + 0.004441 * butane - 345.5,
            0
        ) * 0.04937 AS gas_discount
    FROM months
    LEFT JOIN price_scenarios USING (oil_change_pct, production_month)
),
running AS (
    SELECT
        *,
        CASE WHEN count(revenue) OVER earlier = count(*) OVER earlier
            THEN coalesce(sum(revenue) OVER earlier, 0) END AS earlier_revenue
    FROM valued
    WINDOW earlier AS (
        PARTITION BY oil_change_pct, well_id ORDER BY production_month
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT
    running.*,
    earlier_revenue + revenue AS cumulative_revenue,
    opening + earlier_revenue AS prior_revenue,
    round(prior_revenue::DECIMAL(38, 7), 2) >= allowance_cents AS paid_out,
    CASE WHEN NOT paid_out THEN 5 WHEN paid_out AND oil_price IS NOT NULL
        THEN least(greatest(oil_component + oil_discount, 5), 40) END AS oil_rate,
    CASE WHEN NOT paid_out THEN 5 WHEN paid_out AND gas_price IS NOT NULL
        THEN least(greatest(gas_component + gas_discount, 5), 36) END AS gas_rate,
    CASE WHEN NOT paid_out THEN 5 WHEN paid_out AND propane_price IS NOT NULL
        THEN least(greatest(propane_component + oil_discount, 5), 36) END AS propane_rate,
    CASE WHEN NOT paid_out THEN 5 WHEN paid_out AND butane_price IS NOT NULL
        THEN least(greatest(butane_component + oil_discount, 5), 36) END AS butane_rate
FROM running
LEFT JOIN covered_wells USING (well_id)
