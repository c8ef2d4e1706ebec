SELECT
    position,
    deal_score AS score,
    nullif(operator_name, '') AS operator,
    operator_size_bucket AS size,
    nullif(formation, '') AS formation,
    nullif(region, '') AS region,
    recent_boe_per_day AS boe_per_day,
    liquids_cut AS liquids,
    production_trend_pct AS trend,
    netback_cad_per_boe AS netback
FROM shortlist
