WITH volumes AS (
    SELECT
        *,
        nullif(GasProduction, 0) AS gas,
        EthaneMixVolume + EthaneSpecVolume AS ethane,
        PropaneMixVolume + PropaneSpecVolume AS propane,
        ButaneMixVolume + ButaneSpecVolume AS butane,
        PentaneMixVolume + PentaneSpecVolume AS pentane
    FROM numeric_reports
    WHERE WellID IS NOT NULL
)
SELECT
    WellID AS well_id,
    ProductionMonth AS production_month,
    (ethane + propane + butane + pentane + CondensateProduction) / gas AS liquid_gas_ratio,
    ethane / gas AS ethane_yield,
    propane / gas AS propane_yield,
    butane / gas AS butane_yield,
    pentane / gas AS pentane_yield,
    CondensateProduction / gas AS condensate_yield,
    ResidueGasVolume / gas AS shrinkage
FROM volumes
