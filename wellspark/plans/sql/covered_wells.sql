-- The wells under the royalty framework whose allowance is known.
SELECT DISTINCT
    well_id,
    allowance,
    round(allowance::DECIMAL(38, 7), 2) AS allowance_cents,
    if(isfinite(opening_revenue), opening_revenue, 0) AS opening
FROM cost_allowance
JOIN well_costs USING (well_id)
WHERE spud_date >= DATE '2017-01-01' AND allowance IS NOT NULL
