SELECT
    well_id, production_month, prior_revenue, paid_out, oil_rate, gas_rate, propane_rate,
    butane_rate
FROM scenario_rates
WHERE oil_change_pct = 0
