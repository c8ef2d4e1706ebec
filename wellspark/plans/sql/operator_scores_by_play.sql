WITH plays AS (
    SELECT *, unnest(['region', 'formation']) AS play_kind, unnest([region, formation]) AS play
    FROM deal_screener
)
SELECT
    play_kind,
    play,
    operator_baid,
    operator_size_bucket,
    count(*) AS well_count,
    round(favg(deal_score)::DECIMAL(38, 10), 1)::DOUBLE AS avg_score,
    row_number() OVER (
        PARTITION BY play_kind, play ORDER BY avg_score DESC, operator_baid
    ) AS position
FROM plays
WHERE operator_baid IS NOT NULL AND play IS NOT NULL
GROUP BY play_kind, play, operator_baid, operator_size_bucket
