WITH RECURSIVE neighbours AS (
    SELECT a.well_id, b.well_id AS other
    FROM deal_screener AS a
    JOIN deal_screener AS b USING (operator_baid)
    WHERE 2 * 6371 * asin(sqrt(
        sin(radians(a.latitude - b.latitude) / 2) ** 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * sin(radians(a.longitude - b.longitude) / 2) ** 2
    )) <= 10
),
cores AS (SELECT well_id FROM neighbours GROUP BY well_id HAVING count(*) >= 8),
near_cores AS (SELECT * FROM neighbours WHERE other IN (SELECT well_id FROM cores)),
-- A label spreads from every core well that has no smaller core neighbour.
labels (well_id, label) AS (
    SELECT well_id, well_id FROM near_cores GROUP BY well_id HAVING min(other) = well_id
    UNION
    SELECT near_cores.well_id, label FROM near_cores JOIN labels ON other = labels.well_id
),
members AS (
    SELECT
        well_id,
        package_id,
        count(*) OVER package AS package_wells,
        (sum(recent_boe_per_day::DECIMAL(24, 1)) OVER package)::DOUBLE AS package_boe_per_day,
        avg(deal_score::DECIMAL(18, 1)) OVER package AS package_avg_score
    FROM (SELECT well_id, min(label) AS package_id FROM labels GROUP BY well_id)
    JOIN deal_screener USING (well_id)
    WINDOW package AS (PARTITION BY package_id)
)
SELECT
    well_id,
    operator_baid,
    CASE
        WHEN well_id IN (SELECT well_id FROM cores) THEN 'core'
        WHEN package_id IS NOT NULL THEN 'border'
        ELSE 'noise'
    END AS role,
    members.* EXCLUDE (well_id)
FROM deal_screener
LEFT JOIN members USING (well_id)
