WITH flaring AS (
    SELECT *, round(flare_intensity::DECIMAL(38, 14), 6)::DOUBLE AS rounded
    FROM flare_intensity
    WHERE flare_intensity > 0
)
SELECT
    operator_baid,
    row_number() OVER (
        PARTITION BY operator_baid ORDER BY rounded DESC, facility_id
    )::INTEGER AS position,
    facility_id,
    flaring.facility_name,
    total_flare,
    rounded AS flare_intensity,
    latitude,
    longitude
FROM flaring
JOIN build_facilities USING (facility_id)
JOIN geocode_facilities USING (facility_id)
WHERE operator_baid IS NOT NULL
QUALIFY position <= 5
