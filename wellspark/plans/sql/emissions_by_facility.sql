WITH lifetime AS (
    SELECT
        facility_id,
        sum(produced)::DOUBLE AS total_prod,
        sum(flared)::DOUBLE AS total_flare,
        sum(vented)::DOUBLE AS total_vent,
        sum(emitted)::DOUBLE AS total_emissions
    FROM monthly_gas
    GROUP BY ALL
)
SELECT
    *,
    if(total_prod > 0, total_flare / total_prod, NULL) AS flare_intensity,
    if(total_prod > 0, total_vent / total_prod, NULL) AS vent_intensity,
    if(total_prod > 0, total_emissions / total_prod, NULL) AS emissions_intensity
FROM build_facilities
JOIN geocode_facilities USING (facility_id)
JOIN lifetime USING (facility_id)
