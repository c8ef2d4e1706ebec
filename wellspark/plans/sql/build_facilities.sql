SELECT
    ReportingFacilityID AS facility_id,
    ReportingFacilityName AS facility_name,
    ReportingFacilityType AS facility_type_code,
    ReportingFacilitySubTypeDesc AS facility_subtype,
    OperatorBAID AS operator_baid,
    OperatorName AS operator_name,
    FacilityTownship AS township,
    FacilityRange AS range_num,
    FacilityMeridian AS meridian,
    FacilitySection AS section,
    FacilityLegalSubdivision AS lsd,
    ReportingFacilityLocation AS dls_location,
    facility_type
FROM latest_facility_lines
