SELECT
    ProductionMonth AS production_month,
    ReportingFacilityID AS facility_id,
    ActivityID AS activity_id,
    product_family,
    finite_volume AS volume,
    CASE WHEN product_family IN ('oil', 'condensate', 'water')
        THEN finite_volume * 6.2898 END AS bbl,
    bbl / 30.44 AS bbl_per_day,
    CASE WHEN product_family = 'gas' THEN finite_volume * 35.3147 END AS mcf,
    mcf / 30.44 AS mcf_per_day,
    CASE
        WHEN product_family IN ('oil', 'condensate') THEN bbl
        WHEN product_family = 'gas' THEN finite_volume * (6.2898 / 5.6146)
    END AS boe
FROM facility_lines
