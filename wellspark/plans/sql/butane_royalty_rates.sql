SELECT
    well_id,
    production_month,
    butane_price AS par_price,
    oil_equiv_m3e AS quantity,
    CASE WHEN par_price IS NOT NULL AND quantity IS NOT NULL
        THEN least(greatest(butane_component + least(quantity - 194, 0) * 0.00135 * 100, 5), 36)
    END AS royalty_rate
FROM equivalent_volumes
LEFT JOIN (SELECT * FROM price_scenarios WHERE oil_change_pct = 0) USING (production_month)
