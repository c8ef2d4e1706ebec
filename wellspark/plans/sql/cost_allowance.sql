WITH costs AS (
    SELECT DISTINCT
        well_id,
        CASE WHEN isfinite(COLUMNS('^(acci|t.*)$')) THEN COLUMNS('^(acci|t.*)$') END
    FROM well_costs
)
SELECT
    well_id,
    CASE
        WHEN ratio::DECIMAL(38, 12) < 10 THEN 1
        WHEN ratio IS NOT NULL THEN greatest(0.24, 1.39 - 0.04 * ratio)
    END AS y_factor,
    acci * (
        1170 * (tvd_max - 249) + 3120 * greatest(tvd_max - 2000, 0)
        + y_factor * tll * 800 + tvd_avg * tppe * 0.6
    ) AS allowance
FROM (SELECT *, tmd / nullif(tvd_avg, 0) AS ratio FROM costs)
