SELECT
    ProductionMonth AS production_month,
    ReportingFacilityID AS facility_id,
    ActivityID AS activity_id,
    ProductID AS product_id,
    product_family,
    CASE ActivityID
        WHEN 'PROD' THEN 'Production'
        WHEN 'DISP' THEN 'Disposition (sent out)'
        WHEN 'REC' THEN 'Received'
        WHEN 'FUEL' THEN 'Fuel gas consumed'
        WHEN 'VENT' THEN 'Vented gas'
        WHEN 'INJ' THEN 'Injection'
        WHEN 'FLARE' THEN 'Flared gas'
        ELSE 'Other'
    END AS activity_name,
    facility_type
FROM facility_lines
