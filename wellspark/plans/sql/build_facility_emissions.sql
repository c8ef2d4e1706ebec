SELECT
    facility_id,
    production_month,
    produced::DOUBLE AS production_volume,
    flared::DOUBLE AS flare_volume,
    vented::DOUBLE AS vent_volume,
    burned::DOUBLE AS fuel_volume,
    emitted::DOUBLE AS total_emissions_volume
FROM monthly_gas
