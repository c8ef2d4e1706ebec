SELECT
    well.* EXCLUDE (operator_well_count, operator_size_bucket, netback_cad_per_boe),
    emitted.emissions_intensity,
    operator_well_count,
    operator_size_bucket,
    netback_cad_per_boe,
    deal_score
FROM eligible_wells AS well
JOIN deal_score_breakdown USING (well_id)
LEFT JOIN emissions_intensity AS emitted USING (facility_id)
