WITH wells AS (
    SELECT
        well_id,
        allowance,
        opening,
        round(opening::DECIMAL(38, 7), 2) >= allowance_cents AS paid_before,
        arg_max(cumulative_revenue, production_month) AS latest,
        count(*) > count(cumulative_revenue) AS has_gap,
        min(production_month) FILTER (
            round((opening + cumulative_revenue)::DECIMAL(38, 7), 2) >= allowance_cents
        ) AS reached
    FROM cumulative_revenue
    JOIN covered_wells USING (well_id)
    GROUP BY well_id, allowance, allowance_cents, opening
)
SELECT
    well_id,
    allowance,
    opening + coalesce(latest, 0) AS revenue_to_date,
    greatest(allowance - revenue_to_date, 0) AS remaining_allowance,
    CASE
        WHEN paid_before THEN 'paid_before'
        WHEN reached IS NOT NULL THEN 'paid_out'
        WHEN has_gap THEN 'unknown'
        ELSE 'recovering'
    END AS status,
    if(paid_before, NULL, reached) AS payout_month
FROM wells
