-- Revenue and royalty per well, month and payer, under each oil price scenario.
WITH parts AS (
    SELECT
        well_id,
        production_month,
        facility_id,
        operator_baid,
        sum(boe) AS boe,
        sum(liquids + pentane)::DOUBLE AS heavy,
        sum(COLUMNS(['gigajoules', 'propane', 'butane']))::DOUBLE
    FROM zero_filled_reports
    GROUP BY well_id, production_month, facility_id, operator_baid
)
SELECT
    oil_change_pct,
    well_id,
    production_month,
    facility_id,
    operator_baid,
    CASE paid_out WHEN true THEN 'formula' WHEN false THEN 'minimum' ELSE 'assumed' END
        AS rate_basis,
    boe,
    parts.heavy * oil_price + parts.gigajoules * gas_price
        + parts.propane * propane_price + parts.butane * butane_price AS gross_revenue,
    (
        parts.heavy * oil_price * coalesce(oil_rate, 15)
        + parts.gigajoules * gas_price * coalesce(gas_rate, 15)
        + parts.propane * propane_price * coalesce(propane_rate, 15)
        + parts.butane * butane_price * coalesce(butane_rate, 15)
    ) / 100 AS royalty
FROM parts
JOIN scenario_rates USING (well_id, production_month)
