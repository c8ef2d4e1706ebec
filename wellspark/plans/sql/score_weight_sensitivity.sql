WITH weighted AS (
    SELECT
        *,
        unnest(['base', 'equal', 'seller', 'scale']) AS weighting,
        unnest([[35, 25, 20, 20], [25, 25, 25, 25], [20, 50, 15, 15], [20, 15, 50, 15]]) AS weights
    FROM deal_score_breakdown
),
scored AS (
    SELECT
        weighting,
        well_id,
        round(list_dot_product(
            weights, [liquids_rank, seller_motivation, scale_rank, netback_rank]
        )::DECIMAL(18, 11), 1)::DOUBLE AS score,
        rank() OVER (PARTITION BY weighting ORDER BY score DESC) AS standing
    FROM weighted
)
SELECT
    *,
    max(standing) FILTER (weighting = 'base') OVER (PARTITION BY well_id) - standing
        AS standing_gain
FROM scored
