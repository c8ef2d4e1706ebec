WITH children (relationship, key, known) AS (
    SELECT 'well_facility', facility_id,
        facility_id IN (SELECT ReportingFacilityID FROM volumetrics)
    FROM build_wells
    UNION ALL
    SELECT 'well_field', field_name, field_name IN (SELECT field_code FROM field_codes)
    FROM build_wells
    UNION ALL
    SELECT 'well_formation', left(pool_name, 4),
        left(pool_name, 4) IN (SELECT pool_prefix FROM formation_codes)
    FROM build_wells
    UNION ALL
    SELECT 'well_cost', well_id, well_id IN (SELECT well_id FROM well_costs)
    FROM build_wells
    UNION ALL
    SELECT 'report_price', ProductionMonth,
        ProductionMonth IN (SELECT production_month FROM par_prices)
    FROM ngl_volumes
    UNION ALL
    SELECT 'transfer_party', FromToID, FromToID IN (SELECT ReportingFacilityID FROM volumetrics)
    FROM volumetrics
    WHERE ActivityID IN ('DISP', 'REC')
)
SELECT
    listed.name AS relationship,
    count(children.relationship) AS child_rows,
    count(children.relationship) - count(key) AS null_keys,
    count(key) FILTER (known IS NOT TRUE) AS orphan_rows,
    count(DISTINCT key) FILTER (known IS NOT TRUE) AS orphan_keys
FROM unnest([
    'well_facility', 'well_field', 'well_formation', 'well_cost', 'report_price', 'transfer_party'
]) AS listed (name)
LEFT JOIN children ON children.relationship = listed.name
GROUP BY listed.name
