-- Each month's par prices, with the oil price moved five ways, and each rate's price component.
WITH moved AS (
    SELECT
        oil_change_pct,
        production_month,
        (try_cast(oil_cad_m3 AS DECIMAL(18, 8)) * (100 + oil_change_pct) * 0.01)::VARCHAR::DOUBLE
            AS oil_price,
        if(isfinite(gas_cad_gj), gas_cad_gj, NULL) AS gas_price,
        if(isfinite(propane_cad_m3), propane_cad_m3, NULL) AS propane_price,
        if(isfinite(butane_cad_m3), butane_cad_m3, NULL) AS butane_price
    FROM (SELECT *, unnest([-30, -15, 0, 15, 30]) AS oil_change_pct FROM par_prices)
)
SELECT
    *,
    CASE
        WHEN oil_price > 723.64 THEN ((oil_price - 723.64) * 0.00020 + 0.33440) * 100
        WHEN oil_price > 409.02 THEN ((oil_price - 409.02) * 0.00039 + 0.21170) * 100
        WHEN oil_price > 251.70 THEN ((oil_price - 251.70) * 0.00071 + 0.10) * 100
        WHEN oil_price IS NOT NULL THEN 10
    END AS oil_component,
    CASE
        WHEN gas_price > 6.75 THEN ((gas_price - 6.75) * 0.0225 + 0.24538) * 100
        WHEN gas_price > 3.00 THEN ((gas_price - 3.00) * 0.0425 + 0.086) * 100
        WHEN gas_price > 2.40 THEN ((gas_price - 2.40) * 0.06 + 0.05) * 100
        WHEN gas_price IS NOT NULL THEN 5
    END AS gas_component,
    CASE
        WHEN propane_price > 253.28 THEN ((propane_price - 253.28) * 0.00059 + 0.33347) * 100
        WHEN propane_price > 143.16 THEN ((propane_price - 143.16) * 0.00111 + 0.21122) * 100
        WHEN propane_price > 88.10 THEN ((propane_price - 88.10) * 0.00202 + 0.10) * 100
        WHEN propane_price IS NOT NULL THEN 10
    END AS propane_component,
    CASE
        WHEN butane_price > 506.55 THEN ((butane_price - 506.55) * 0.00031 + 0.33235) * 100
        WHEN butane_price > 286.31 THEN ((butane_price - 286.31) * 0.00055 + 0.21122) * 100
        WHEN butane_price > 176.19 THEN ((butane_price - 176.19) * 0.00101 + 0.10) * 100
        WHEN butane_price IS NOT NULL THEN 10
    END AS butane_component
FROM moved
