SELECT
    row_number() OVER (ORDER BY avg_score DESC, operator_name NULLS LAST)::INTEGER AS position,
    *
FROM (
    SELECT
        operator_name,
        round(favg(deal_score)::DECIMAL(38, 10), 1)::DOUBLE AS avg_score,
        count(*) AS well_count,
        round(sum(recent_boe_per_day::DECIMAL(24, 1)))::DOUBLE AS total_boe_per_day
    FROM deal_screener
    WHERE operator_well_count < 100
    GROUP BY ALL
)
WHERE well_count >= 3
QUALIFY position <= 15
