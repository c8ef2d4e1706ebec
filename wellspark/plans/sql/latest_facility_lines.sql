-- The one line of each facility that its attributes come from.
SELECT *
FROM facility_lines
WHERE ReportingFacilityID IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ReportingFacilityID
    ORDER BY
        ProductionMonth DESC,
        ReportingFacilityName DESC NULLS LAST,
        ReportingFacilityType DESC NULLS LAST,
        ReportingFacilitySubTypeDesc DESC NULLS LAST,
        OperatorBAID DESC NULLS LAST,
        OperatorName DESC NULLS LAST,
        FacilityTownship DESC NULLS LAST,
        FacilityRange DESC NULLS LAST,
        FacilityMeridian DESC NULLS LAST,
        FacilitySection DESC NULLS LAST,
        FacilityLegalSubdivision DESC NULLS LAST,
        ReportingFacilityLocation DESC NULLS LAST
) = 1
