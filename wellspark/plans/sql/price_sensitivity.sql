SELECT
    oil_change_pct,
    operator_baid,
    fsum(gross_revenue) AS gross_revenue,
    fsum(royalty) AS royalty,
    fsum(gross_revenue) - fsum(royalty) AS net_revenue,
    count(DISTINCT well_id) FILTER (rate_basis = 'formula') AS formula_wells
FROM scenario_royalty
WHERE gross_revenue IS NOT NULL
GROUP BY oil_change_pct, operator_baid
