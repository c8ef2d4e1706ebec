-- The exact gas volumes of each facility and month.
SELECT
    ReportingFacilityID AS facility_id,
    ProductionMonth AS production_month,
    coalesce(sum(amount) FILTER (ActivityID = 'PROD'), 0) AS produced,
    coalesce(sum(amount) FILTER (ActivityID = 'FLARE'), 0) AS flared,
    coalesce(sum(amount) FILTER (ActivityID = 'VENT'), 0) AS vented,
    coalesce(sum(amount) FILTER (ActivityID = 'FUEL'), 0) AS burned,
    coalesce(sum(amount) FILTER (ActivityID <> 'PROD'), 0) AS emitted
FROM facility_lines
WHERE ReportingFacilityID IS NOT NULL
    AND product_family = 'gas'
    AND ActivityID IN ('PROD', 'FLARE', 'VENT', 'FUEL')
GROUP BY ALL
