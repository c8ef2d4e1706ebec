SELECT well_id, production_month, revenue, cumulative_revenue
FROM scenario_rates
WHERE oil_change_pct = 0
