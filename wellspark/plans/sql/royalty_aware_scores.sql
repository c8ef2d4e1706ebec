WITH actual AS (
    SELECT
        well_id,
        round(
            ((sum(gross_revenue) - sum(royalty) - 12 * sum(boe)) / sum(boe))::DECIMAL(38, 10), 1
        )::DOUBLE AS netback
    FROM scenario_royalty
    WHERE oil_change_pct = 0 AND production_month >= '2025-07' AND gross_revenue IS NOT NULL
    GROUP BY well_id
    HAVING sum(boe) > 0
)
SELECT
    well_id,
    netback_cad_per_boe,
    coalesce(netback, netback_cad_per_boe) AS royalty_netback,
    netback IS NULL AS uses_proxy,
    deal_score,
    round((
        35 * liquids_rank + 25 * seller_motivation + 20 * scale_rank
        + 20 * percent_rank() OVER (ORDER BY royalty_netback)
    )::DECIMAL(18, 11), 1)::DOUBLE AS royalty_score
FROM deal_score_breakdown
JOIN well_metrics USING (well_id)
LEFT JOIN actual USING (well_id)
