SELECT well_id, COLUMNS('^early_')
FROM well_window_averages
WHERE well_id IN (SELECT WellID FROM ngl_volumes WHERE ProductionMonth < '2024-07')
