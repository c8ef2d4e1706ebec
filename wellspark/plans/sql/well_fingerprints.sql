-- The log rates of each well's first six producing months.
SELECT
    well_id,
    formation,
    list(ln(boe_per_day) ORDER BY production_month)[:6] AS fingerprint,
    count(*) AS months,
    arg_max(boe_per_day, production_month) AS last_rate
FROM well_boe_series
JOIN classify_formations USING (well_id)
WHERE formation IS NOT NULL
GROUP BY well_id, formation
HAVING count(*) >= 6
