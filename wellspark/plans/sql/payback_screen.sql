SELECT
    well_id,
    formation,
    50000 * recent_boe_per_day AS acquisition_cost,
    365 * recent_boe_per_day * netback_cad_per_boe AS annual_cash_flow,
    if(annual_cash_flow > 0, acquisition_cost / annual_cash_flow, NULL) AS payback_years,
    if(recent_oil_m3 > 0, coalesce(recent_gas_e3m3, 0) / recent_oil_m3, NULL) AS gas_oil_ratio,
    (
        round(gas_oil_ratio, 12) < 1
        AND production_trend_pct < -0.1
        AND operator_well_count < 50
        AND round(payback_years, 12) <= 3
    ) IS TRUE AS is_target
FROM deal_screener
