WITH counted_from_zero AS (
    SELECT
        ReportingFacilityID AS facility_id,
        CASE WHEN on_grid THEN FacilityTownship::INTEGER - 1 END AS t,
        CASE WHEN on_grid THEN FacilityRange::INTEGER - 1 END AS r,
        CASE WHEN on_grid THEN FacilityMeridian::INTEGER - 4 END AS m,
        CASE WHEN on_grid THEN FacilitySection::INTEGER - 1 END AS s,
        CASE WHEN on_grid THEN FacilityLegalSubdivision::INTEGER - 1 END AS l
    FROM latest_facility_lines
),
miles AS (
    SELECT
        facility_id,
        m,
        6 * t + s // 6 + (l // 4 + 0.5) / 4 AS north,
        6 * r + if(s // 6 % 2 = 0, s % 6, 5 - s % 6)
            + (if(l // 4 % 2 = 0, l % 4, 3 - l % 4) + 0.5) / 4 AS west
    FROM counted_from_zero
)
SELECT
    facility_id,
    49 + north * 1.609344 / 111.2 AS latitude,
    -(110 + 4 * m + west * 1.609344 / (111.32 * cos(radians(latitude)))) AS longitude
FROM miles
