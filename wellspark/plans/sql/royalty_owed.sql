SELECT * EXCLUDE (oil_change_pct) REPLACE (boe::DOUBLE AS boe)
FROM scenario_royalty
WHERE oil_change_pct = 0
