-- The volumes of each well report, with a missing measure counted as 0.
SELECT
    WellID AS well_id,
    ProductionMonth AS production_month,
    ReportingFacilityID AS facility_id,
    OperatorBAID AS operator_baid,
    copy_number,
    coalesce(GasProduction, 0) AS gas,
    coalesce(OilProduction, 0) + coalesce(CondensateProduction, 0) AS liquids,
    coalesce(ResidueGasVolume, 0) AS residue,
    coalesce(Energy, 0) AS gigajoules,
    coalesce(EthaneMixVolume, 0) + coalesce(EthaneSpecVolume, 0) AS ethane,
    coalesce(PropaneMixVolume, 0) + coalesce(PropaneSpecVolume, 0) AS propane,
    coalesce(ButaneMixVolume, 0) + coalesce(ButaneSpecVolume, 0) AS butane,
    coalesce(PentaneMixVolume, 0) + coalesce(PentaneSpecVolume, 0) AS pentane,
    coalesce(EthaneSpecVolume, 0) + coalesce(PropaneSpecVolume, 0)
        + coalesce(ButaneSpecVolume, 0) + coalesce(PentaneSpecVolume, 0) AS spec,
    ethane + propane + butane + pentane AS ngl,
    liquids * 6.293 + gas * 5.886 AS boe
FROM decimal_reports
