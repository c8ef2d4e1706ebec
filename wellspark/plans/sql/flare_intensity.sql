SELECT facility_id, facility_name, operator_name, total_flare, total_prod, flare_intensity
FROM emissions_by_facility
