SELECT
    screen_id,
    row_number() OVER (
        PARTITION BY screen_id ORDER BY deal_score DESC, well_id
    )::INTEGER AS position,
    well_id,
    operator_name,
    deal_score,
    recent_boe_per_day
FROM saved_screens AS screen
JOIN deal_screener AS well
    ON coalesce(screen.formation, 'All') IN ('All', well.formation)
    AND coalesce(screen.region, 'All') IN ('All', well.region)
    AND coalesce(screen.size_bucket, 'All') IN ('All', well.operator_size_bucket)
    AND deal_score >= coalesce(min_score, 50)
    AND liquids_cut::DECIMAL(24, 3) * 100 >= coalesce(min_liquids_pct, 0)
    AND recent_boe_per_day >= coalesce(min_boe, 0)
QUALIFY position <= coalesce(top_n, 100)
