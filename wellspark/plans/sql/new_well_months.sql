-- The first two years of the wells whose start is on record and whose formation is known.
SELECT well_id, formation, month_index, boe_per_day
FROM well_boe_series
JOIN classify_formations USING (well_id)
WHERE is_new_well AND month_index < 24 AND formation IS NOT NULL
