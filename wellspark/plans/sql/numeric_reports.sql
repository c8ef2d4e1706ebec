-- The well reports with numeric measures, and which copy of an identical report each one is.
WITH parsed AS (
    SELECT
        ReportingFacilityID, ReportingFacilityName, OperatorBAID, OperatorName, ProductionMonth,
        WellID, Field, Pool, Area,
        row_number() OVER (PARTITION BY list_value(*COLUMNS(*))) AS copy_number,
        len(list_filter(
            list_value(*COLUMNS('^(Hours|Energy|.*Production|.*Volume)$')),
            lambda filed: trim(filed, ' ') <> ''
        )) AS filled_count,
        try_cast(regexp_extract(
            COLUMNS('^(Hours|Energy|.*Production|.*Volume)$'),
            '^ *([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?) *$', 1
        ) AS DOUBLE)
    FROM ngl_volumes
)
SELECT
    ReportingFacilityID, ReportingFacilityName, OperatorBAID, OperatorName, ProductionMonth,
    WellID, Field, Pool, Area, copy_number, filled_count,
    CASE WHEN isfinite(COLUMNS('^(Hours|Energy|.*Production|.*Volume)$'))
        THEN COLUMNS('^(Hours|Energy|.*Production|.*Volume)$') END
FROM parsed
