WITH latest AS (
    SELECT
        WellID AS well_id,
        ReportingFacilityID AS facility_id,
        ReportingFacilityName AS facility_name,
        OperatorBAID AS operator_baid,
        OperatorName AS operator_name,
        Field AS field_name,
        Pool AS pool_name,
        Area AS area_name
    FROM ngl_volumes
    QUALIFY row_number() OVER (
        PARTITION BY WellID
        ORDER BY
            ProductionMonth DESC,
            ReportingFacilityID DESC NULLS LAST,
            ReportingFacilityName DESC NULLS LAST,
            OperatorBAID DESC NULLS LAST,
            OperatorName DESC NULLS LAST,
            Field DESC NULLS LAST,
            Pool DESC NULLS LAST,
            Area DESC NULLS LAST
    ) = 1
),
totals AS (
    SELECT
        WellID AS well_id,
        sum(GasProduction)::DOUBLE AS total_gas_e3m3,
        sum(OilProduction)::DOUBLE AS total_oil_m3,
        sum(CondensateProduction)::DOUBLE AS total_condensate_m3,
        sum(WaterProduction)::DOUBLE AS total_water_m3,
        sum(EthaneMixVolume)::DOUBLE AS total_ethane_mix_m3,
        sum(EthaneSpecVolume)::DOUBLE AS total_ethane_spec_m3,
        sum(PropaneMixVolume)::DOUBLE AS total_propane_mix_m3,
        sum(PropaneSpecVolume)::DOUBLE AS total_propane_spec_m3,
        sum(ButaneMixVolume)::DOUBLE AS total_butane_mix_m3,
        sum(ButaneSpecVolume)::DOUBLE AS total_butane_spec_m3,
        sum(PentaneMixVolume)::DOUBLE AS total_pentane_mix_m3,
        sum(PentaneSpecVolume)::DOUBLE AS total_pentane_spec_m3,
        min(ProductionMonth) AS first_production_month,
        max(ProductionMonth) AS last_production_month,
        count(DISTINCT ProductionMonth) AS active_months
    FROM decimal_reports
    GROUP BY ALL
)
SELECT latest.*, field_display_name, totals.* EXCLUDE (well_id)
FROM latest
JOIN totals USING (well_id)
LEFT JOIN field_codes ON field_code = field_name
