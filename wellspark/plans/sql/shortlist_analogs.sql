WITH measured AS (
    SELECT
        sought.well_id,
        other.well_id AS analog_id,
        round(list_distance(sought.fingerprint, other.fingerprint)::DECIMAL(38, 14), 6)::DOUBLE
            AS distance,
        other.months AS analog_months,
        other.last_rate AS analog_last_rate
    FROM well_fingerprints AS sought
    JOIN well_fingerprints AS other USING (formation)
    WHERE sought.well_id IN (SELECT well_id FROM shortlist) AND other.well_id <> sought.well_id
)
SELECT
    well_id,
    row_number() OVER (PARTITION BY well_id ORDER BY distance, analog_id)::INTEGER AS position,
    * EXCLUDE (well_id)
FROM measured
QUALIFY position <= 10
