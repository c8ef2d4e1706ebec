SELECT
    WellID AS well_id,
    ProductionMonth AS production_month,
    gas_e3m3,
    oil_m3,
    cond_m3,
    if(isfinite(wti_usd_bbl), wti_usd_bbl, NULL) AS wti_usd_bbl,
    if(isfinite(wcs_cad_bbl), wcs_cad_bbl, NULL) AS wcs_cad_bbl,
    if(isfinite(aeco_cad_gj), aeco_cad_gj, NULL) AS aeco_cad_gj,
    if(isfinite(usd_cad), usd_cad, NULL) AS usd_cad,
    market_prices.production_month IS NOT NULL AS priced
FROM well_months
LEFT JOIN market_prices ON market_prices.production_month = ProductionMonth
