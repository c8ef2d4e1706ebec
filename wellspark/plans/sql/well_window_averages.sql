SELECT
    WellID AS well_id,
    count(*) FILTER (is_recent) AS recent_months,
    avg(GasProduction) FILTER (is_recent) AS recent_gas_e3m3,
    avg(OilProduction) FILTER (is_recent) AS recent_oil_m3,
    avg(CondensateProduction) FILTER (is_recent) AS recent_cond_m3,
    avg(WaterProduction) FILTER (is_recent) AS recent_water_m3,
    avg(GasProduction) FILTER (is_early) AS early_gas_e3m3,
    avg(OilProduction) FILTER (is_early) AS early_oil_m3,
    avg(CondensateProduction) FILTER (is_early) AS early_cond_m3
FROM (
    SELECT *, ProductionMonth >= '2025-07' AS is_recent, ProductionMonth < '2024-07' AS is_early
    FROM decimal_reports
    WHERE WellID IS NOT NULL
)
GROUP BY ALL
