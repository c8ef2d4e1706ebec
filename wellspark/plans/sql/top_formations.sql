SELECT row_number() OVER (ORDER BY avg_score DESC, formation)::INTEGER AS position, *
FROM (
    SELECT
        formation,
        round(favg(deal_score)::DECIMAL(38, 10), 1)::DOUBLE AS avg_score,
        count(*) AS well_count,
        round(favg(netback_cad_per_boe)::DECIMAL(38, 10), 1)::DOUBLE AS avg_netback
    FROM deal_screener
    GROUP BY ALL
)
QUALIFY position <= 12
