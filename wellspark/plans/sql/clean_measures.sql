SELECT
    WellID,
    ReportingFacilityID,
    ProductionMonth,
    COLUMNS('^(Hours|Energy|.*Production|.*Volume)$'),
    (
        filled_count - list_count(list_value(*COLUMNS('^(Hours|Energy|.*Production|.*Volume)$')))
    )::INTEGER AS malformed_count
FROM numeric_reports
