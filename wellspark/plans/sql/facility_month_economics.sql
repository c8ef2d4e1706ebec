WITH produced AS (
    SELECT
        ReportingFacilityID AS facility_id,
        ProductionMonth AS production_month,
        max(OperatorBAID) AS operator_baid,
        coalesce(
            sum(amount) FILTER (ActivityID = 'PROD' AND product_family IN ('oil', 'condensate')), 0
        )::DOUBLE AS liquids_m3
    FROM facility_lines
    WHERE ReportingFacilityID IS NOT NULL
    GROUP BY ALL
)
SELECT
    report.*,
    coalesce(gas.produced, 0)::DOUBLE AS gas_e3m3,
    coalesce(flared, 0)::DOUBLE AS flare_volume,
    coalesce(vented, 0)::DOUBLE AS vent_volume,
    coalesce(burned, 0)::DOUBLE AS fuel_volume,
    liquids_m3 * 6.293 + gas_e3m3 * 5.886 AS boe,
    if(
        isfinite(wcs_cad_bbl) AND isfinite(aeco_cad_gj),
        liquids_m3 * 6.293 * wcs_cad_bbl + gas_e3m3 * 35 * aeco_cad_gj,
        NULL
    ) AS gross_revenue,
    if(isfinite(aeco_cad_gj), (flare_volume + vent_volume) * 35 * aeco_cad_gj, NULL)
        AS lost_gas_value,
    if(round(boe, 10) > 0, (0.85 * gross_revenue - 12 * boe) / boe, NULL) AS netback_cad_per_boe
FROM produced AS report
LEFT JOIN monthly_gas AS gas USING (facility_id, production_month)
LEFT JOIN market_prices USING (production_month)
