SELECT
    row_number() OVER (ORDER BY deal_score DESC, well_id)::INTEGER AS position,
    well_id, deal_score, operator_name, operator_size_bucket, formation, region, recent_boe_per_day,
    round(liquids_cut::DECIMAL(24, 3) * 100)::DOUBLE AS liquids_pct,
    round(production_trend_pct::DECIMAL(24, 3) * 100)::DOUBLE AS trend_pct,
    netback_cad_per_boe
FROM deal_screener
QUALIFY position <= 30
