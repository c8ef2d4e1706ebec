SELECT
    OperatorBAID AS operator_baid,
    ProductionMonth AS production_month,
    product_family,
    CASE product_family WHEN 'gas' THEN 'e3m3' WHEN 'other' THEN NULL ELSE 'm3' END AS unit,
    count(*) AS line_count,
    count(DISTINCT ReportingFacilityID) AS facility_count,
    sum(amount)::DOUBLE AS volume
FROM facility_lines
WHERE ActivityID = 'PROD'
GROUP BY ALL
