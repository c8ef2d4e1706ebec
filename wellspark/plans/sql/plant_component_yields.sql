WITH plants AS (
    SELECT plant_id, sum(coalesce(COLUMNS('.*(Production|MixVolume|SpecVolume)$'), 0)) AS "\0"
    FROM decimal_reports
    JOIN gas_route_to_plant ON facility_id = ReportingFacilityID
    WHERE GasProduction > 0 AND plant_id IS NOT NULL
    GROUP BY plant_id
), steps AS (
    SELECT
        plant_id,
        unnest(['ethane', 'propane', 'butane', 'pentane', 'condensate']) AS component,
        unnest([1, 2, 3, 4, 5]) AS position,
        GasProduction AS gas,
        unnest([
            EthaneMixVolume, PropaneMixVolume, ButaneMixVolume, PentaneMixVolume,
            CondensateProduction
        ]) AS mix,
        unnest([EthaneSpecVolume, PropaneSpecVolume, ButaneSpecVolume, PentaneSpecVolume, NULL])
            AS spec
    FROM plants
)
SELECT
    plant_id,
    component,
    position,
    gas::DOUBLE AS gas_e3m3,
    (mix + coalesce(spec, 0))::DOUBLE AS volume_m3,
    if(volume_m3 > 0, spec / volume_m3, NULL) AS spec_share,
    volume_m3 / gas_e3m3 AS component_yield,
    sum(component_yield) OVER (PARTITION BY plant_id ORDER BY position) AS running_yield,
    rank() OVER (
        PARTITION BY component ORDER BY round(component_yield::DECIMAL(38, 14), 6) DESC
    ) AS standing
FROM steps
