SELECT
    ProductionMonth AS production_month,
    ReportingFacilityID AS facility_id,
    OperatorBAID AS operator_baid,
    ActivityID AS activity_id,
    ProductID AS product_id,
    finite_volume AS volume,
    facility.facility_name,
    facility.facility_type,
    place.region,
    facility.operator_baid AS current_operator_baid,
    company.operator_name,
    company.facility_count AS operator_facility_count
FROM facility_lines
LEFT JOIN build_facilities AS facility ON facility.facility_id = ReportingFacilityID
LEFT JOIN assign_regions AS place ON place.facility_id = ReportingFacilityID
LEFT JOIN build_operators AS company ON company.operator_baid = OperatorBAID
