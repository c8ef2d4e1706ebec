SELECT
    row_number() OVER (ORDER BY deal_score DESC, well_id)::INTEGER AS position,
    well_id, deal_score, operator_name, formation, region, operator_size_bucket,
    recent_boe_per_day, liquids_cut, production_trend_pct, netback_cad_per_boe
FROM deal_screener
QUALIFY position <= 10
