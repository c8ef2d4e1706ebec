SELECT
    CASE grouping(operator_baid, facility_id, production_month)
        WHEN 0 THEN 'facility_month'
        WHEN 2 THEN 'operator_month'
        WHEN 3 THEN 'operator'
        WHEN 6 THEN 'month'
        ELSE 'total'
    END AS level,
    operator_baid,
    facility_id,
    production_month,
    sum(boe)::DOUBLE AS boe,
    fsum(gross_revenue) AS gross_revenue,
    fsum(royalty) AS royalty,
    CASE WHEN sum(boe) > 0
        THEN (fsum(gross_revenue) - fsum(royalty) - 12 * sum(boe)) / sum(boe)
    END AS netback_cad_per_boe
FROM scenario_royalty
WHERE oil_change_pct = 0 AND gross_revenue IS NOT NULL
GROUP BY GROUPING SETS (
    (operator_baid, facility_id, production_month),
    (operator_baid, production_month),
    (operator_baid),
    (production_month),
    ()
)
HAVING count(*) > 0
