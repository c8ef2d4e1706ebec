WITH parts AS (
    SELECT
        well_id,
        percent_rank() OVER (ORDER BY liquids_cut) AS liquids_rank,
        percent_rank() OVER (ORDER BY recent_boe_per_day) AS scale_rank,
        percent_rank() OVER (ORDER BY netback_cad_per_boe) AS netback_rank,
        coalesce(production_trend_pct < -0.1, false) AS declining,
        CASE operator_size_bucket
            WHEN 'Micro (<30)' THEN if(declining, 1, 0.65)
            WHEN 'Small (30-99)' THEN if(declining, 0.55, 0.35)
            ELSE if(declining, 0.2, 0.05)
        END::DOUBLE AS seller_motivation
    FROM eligible_wells
)
SELECT
    *,
    round((
        35 * liquids_rank + 25 * seller_motivation + 20 * scale_rank + 20 * netback_rank
    )::DECIMAL(18, 11), 1)::DOUBLE AS deal_score
FROM parts
