SELECT
    WellID,
    ProductionMonth,
    GasProduction AS gas_e3m3,
    OilProduction AS oil_m3,
    CondensateProduction AS cond_m3,
    PropaneMixVolume + PropaneSpecVolume AS propane_m3,
    ButaneMixVolume + ButaneSpecVolume AS butane_m3,
    PentaneMixVolume + PentaneSpecVolume AS pentane_m3,
    EthaneMixVolume + EthaneSpecVolume AS ethane_m3,
    Energy AS energy_gj
FROM numeric_reports
WHERE WellID IS NOT NULL
