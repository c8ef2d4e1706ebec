SELECT well_id, pool_name, formation
FROM build_wells
LEFT JOIN formation_codes ON pool_prefix = left(pool_name, 4) AND length(pool_prefix) = 4
