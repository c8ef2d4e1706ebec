-- The well reports with measures that add up exactly.
SELECT
    ReportingFacilityID, ReportingFacilityName, OperatorBAID, OperatorName, ProductionMonth,
    WellID, Field, Pool, Area, copy_number,
    COLUMNS('^(Hours|Energy|.*Production|.*Volume)$')::DECIMAL(24, 8)
FROM numeric_reports
