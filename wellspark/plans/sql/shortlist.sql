SELECT row_number() OVER (ORDER BY deal_score DESC, well_id)::INTEGER AS position, *
FROM screen
QUALIFY position <= 100
