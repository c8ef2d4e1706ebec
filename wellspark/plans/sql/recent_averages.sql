SELECT well_id, COLUMNS('^recent_')
FROM well_window_averages
WHERE recent_months > 0
