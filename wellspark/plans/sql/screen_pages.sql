SELECT
    well_id,
    deal_score,
    row_number() OVER (ORDER BY deal_score DESC, well_id) AS position,
    (position - 1) // 100 + 1 AS page,
    ((position - 1) % 100 + 1)::INTEGER AS row_on_page,
    count(*) OVER () AS total_rows
FROM screen
