WITH latest AS (
    SELECT production_month AS price_month, wcs_cad_bbl, aeco_cad_gj
    FROM market_prices
    WHERE isfinite(wcs_cad_bbl) AND isfinite(aeco_cad_gj)
    ORDER BY production_month DESC
    LIMIT 1
), valued AS (
    SELECT
        well_id, operator_baid, operator_name, operator_well_count, formation, latitude, longitude,
        recent_boe_per_day, production_trend_pct,
        if(recent_oil_m3 > 0, gas / recent_oil_m3, NULL) AS gas_oil_ratio,
        deal_score,
        price_month,
        round((
            0.85 * (wcs_cad_bbl * liquids_boe + 35 * aeco_cad_gj * gas) / boe_divisor - 12
        )::DECIMAL(38, 10), 1)::DOUBLE AS market_netback,
        50000 * recent_boe_per_day AS acquisition_cost,
        365 * recent_boe_per_day * market_netback AS annual_cash_flow,
        if(annual_cash_flow > 0, acquisition_cost / annual_cash_flow, NULL) AS payback_years
    FROM deal_screener JOIN window_volumes USING (well_id), latest
)
SELECT row_number() OVER (ORDER BY market_netback DESC, deal_score DESC, well_id) AS position, *
FROM valued
WHERE round(gas_oil_ratio, 12) < 1
    AND production_trend_pct < -0.1
    AND operator_well_count < 50
    AND round(payback_years, 12) <= 3
