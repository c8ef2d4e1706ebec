WITH RECURSIVE links AS (
    SELECT DISTINCT ReportingFacilityID AS sender, FromToID AS receiver
    FROM facility_lines
    WHERE ActivityID = 'DISP' AND product_family = 'gas' AND ReportingFacilityID IS NOT NULL
),
routes (facility_id, plant_id, hops) USING KEY (facility_id) AS (
    SELECT facility_id, facility_id, 0 FROM build_facilities WHERE facility_type_code = 'GP'
    UNION ALL
    SELECT sender, min(plant_id), min(hops) + 1
    FROM routes
    JOIN links ON receiver = facility_id
    WHERE sender NOT IN (SELECT facility_id FROM recurring.routes)
    GROUP BY sender
)
SELECT facility_id, plant_id, hops
FROM build_facilities
LEFT JOIN routes USING (facility_id)
