-- Each well's unrounded BOE, with every divisor null unless it is above 0.
WITH volumes AS (
    SELECT
        well_id,
        list_sum([total_oil_m3, total_condensate_m3, 0]) * 6.293
            + coalesce(total_gas_e3m3, 0) * 5.886 AS lifetime_boe,
        coalesce(recent_gas_e3m3, 0) AS gas,
        coalesce(recent_water_m3, 0) AS water,
        list_sum([recent_oil_m3, recent_cond_m3, 0]) AS liquids,
        liquids * 6.293 AS liquids_boe,
        liquids_boe + gas * 5.886 AS boe,
        (early_oil_m3 + coalesce(early_cond_m3, 0)) * 6.293
            + coalesce(early_gas_e3m3, 0) * 5.886 AS early_boe
    FROM well_window_averages
    JOIN build_wells USING (well_id)
)
SELECT
    *,
    if(round(boe, 10) > 0, boe, NULL) AS boe_divisor,
    if(round(early_boe, 10) > 0, early_boe, NULL) AS early_divisor,
    if(round(liquids + water, 10) > 0, liquids + water, NULL) AS liquid_divisor
FROM volumes
