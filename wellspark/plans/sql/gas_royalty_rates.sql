SELECT
    well_id,
    production_month,
    gas_price AS par_price,
    gas_equiv_e3m3e AS quantity,
    CASE WHEN par_price IS NOT NULL AND quantity IS NOT NULL
        THEN least(greatest(gas_component + least(quantity - 345.5, 0) * 0.0004937 * 100, 5), 36)
    END AS royalty_rate
FROM equivalent_volumes
LEFT JOIN (SELECT * FROM price_scenarios WHERE oil_change_pct = 0) USING (production_month)
