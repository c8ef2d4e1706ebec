SELECT
    WellID AS well_id,
    ProductionMonth AS production_month,
    GasProduction / nullif(OilProduction, 0) AS gas_oil_ratio,
    CASE
        WHEN gas_oil_ratio < 1 THEN 'oil'
        WHEN gas_oil_ratio >= 1 OR (OilProduction = 0 AND GasProduction > 0) THEN 'gas'
    END AS well_class,
    WaterProduction / nullif(WaterProduction + OilProduction, 0) AS oil_water_cut
FROM numeric_reports
WHERE WellID IS NOT NULL
