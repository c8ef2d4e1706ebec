WITH coloured AS (
    SELECT
        *,
        CASE
            WHEN deal_score >= 85 THEN [22, 163, 74, 220]
            WHEN deal_score >= 70 THEN [132, 204, 22, 210]
            WHEN deal_score >= 55 THEN [234, 179, 8, 200]
            WHEN deal_score >= 40 THEN [249, 115, 22, 190]
            ELSE [239, 68, 68, 180]
        END AS colour
    FROM deal_screener
)
SELECT
    well_id,
    latitude,
    longitude,
    least(greatest(300 * sqrt(recent_boe_per_day), 800), 9000) AS radius,
    colour[1] AS red,
    colour[2] AS green,
    colour[3] AS blue,
    colour[4] AS alpha,
    -- Casting a double to an integer rounds half to even.
    (liquids_cut * 100)::BIGINT AS liquids_pct_label,
    (coalesce(production_trend_pct, 0) * 100)::BIGINT AS trend_pct_label,
    recent_boe_per_day::BIGINT AS recent_boe_label,
    deal_score AS deal_score_label,
    netback_cad_per_boe AS netback_label
FROM coloured
