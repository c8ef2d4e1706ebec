WITH faults AS (
    SELECT
        ProductionMonth,
        coalesce(ReportingFacilityID, '') = '' OR coalesce(OperatorBAID, '') = '' AS no_key,
        coalesce(ActivityID, '') NOT IN ('PROD', 'DISP', 'REC', 'FUEL', 'VENT', 'INJ', 'FLARE')
            AS no_activity,
        coalesce(finite_volume, -1) < 0 AS no_volume,
        coalesce(
            isfinite(Hours)
            AND Hours NOT BETWEEN 0 AND 24 * day(last_day((ProductionMonth || '-01')::DATE)),
            false
        ) AS wrong_hours,
        NOT on_grid AS off_grid
    FROM facility_lines
),
originals AS (
    SELECT ProductionMonth, count(*) AS distinct_rows
    FROM (SELECT DISTINCT * FROM volumetrics)
    GROUP BY ALL
)
SELECT
    ProductionMonth AS production_month,
    count(*) AS total_rows,
    count(*) FILTER (no_key) AS missing_key,
    count(*) FILTER (no_activity) AS unknown_activity,
    count(*) FILTER (no_volume) AS bad_volume,
    count(*) FILTER (wrong_hours) AS bad_hours,
    count(*) FILTER (off_grid) AS bad_location,
    count(*) FILTER (no_key OR no_activity OR no_volume OR wrong_hours OR off_grid) AS faulty_rows,
    count(*) - max(distinct_rows) AS surplus_copies
FROM faults
JOIN originals USING (ProductionMonth)
GROUP BY ALL
