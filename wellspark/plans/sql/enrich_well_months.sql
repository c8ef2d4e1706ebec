SELECT
    WellID AS well_id,
    ProductionMonth AS production_month,
    OperatorBAID AS operator_baid,
    GasProduction AS gas_e3m3,
    OilProduction AS oil_m3,
    well.facility_id AS current_facility_id,
    well.operator_baid AS current_operator_baid,
    field_name,
    field_display_name,
    formation,
    first_production_month
FROM numeric_reports
LEFT JOIN build_wells AS well ON well.well_id = WellID
LEFT JOIN classify_formations AS rock ON rock.well_id = WellID
