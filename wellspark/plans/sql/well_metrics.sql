SELECT
    well_id,
    round(lifetime_boe::DECIMAL(38, 8), 1)::DOUBLE AS cum_boe,
    round(boe::DECIMAL(38, 9), 1)::DOUBLE AS recent_boe_monthly,
    round((boe / 30.4)::DECIMAL(38, 10), 1)::DOUBLE AS recent_boe_per_day,
    round((liquids_boe / boe_divisor)::DECIMAL(38, 12), 3)::DOUBLE AS liquids_cut,
    round((water / liquid_divisor)::DECIMAL(38, 12), 3)::DOUBLE AS water_cut,
    round((boe / early_divisor - 1)::DECIMAL(38, 12), 3)::DOUBLE AS production_trend_pct,
    round(
        ((0.85 * (75 * liquids_boe + 87.5 * gas) - 12 * boe) / boe_divisor)::DECIMAL(38, 10), 1
    )::DOUBLE AS netback_cad_per_boe
FROM window_volumes
