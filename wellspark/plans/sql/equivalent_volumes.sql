SELECT
    WellID AS well_id,
    ProductionMonth AS production_month,
    heavy + 0.6817 * propane_m3 + 0.7908 * butane_m3 AS oil_equiv_m3e,
    gas_e3m3 + 0.001 * ethane_m3 + 5.6146 * heavy + 0.003829 * propane_m3 + 0.004441 * butane_m3
        AS gas_equiv_e3m3e
FROM (SELECT *, oil_m3 + cond_m3 + pentane_m3 AS heavy FROM well_months)
