-- The facility reports with their product family and a volume that adds up exactly.
SELECT
    *,
    CASE
        WHEN ProductID LIKE '%OIL%' OR ProductID LIKE '%CRD%' THEN 'oil'
        WHEN ProductID LIKE '%GAS%' THEN 'gas'
        WHEN ProductID LIKE '%CND%' OR ProductID LIKE '%COND%' THEN 'condensate'
        WHEN ProductID LIKE '%WTR%' OR ProductID LIKE '%WATER%' THEN 'water'
        ELSE 'other'
    END AS product_family,
    CASE ReportingFacilityType
        WHEN 'BT' THEN 'Battery'
        WHEN 'GP' THEN 'Gas Plant'
        WHEN 'GS' THEN 'Gas Gathering System'
        WHEN 'IF' THEN 'Injection Facility'
        ELSE 'Other'
    END AS facility_type,
    coalesce(
        try_cast(regexp_extract(FacilityTownship, '^ *[0-9]+ *$') AS INTEGER) BETWEEN 1 AND 126
        AND try_cast(regexp_extract(FacilityRange, '^ *[0-9]+ *$') AS INTEGER) BETWEEN 1 AND 30
        AND try_cast(regexp_extract(FacilityMeridian, '^ *[0-9]+ *$') AS INTEGER) BETWEEN 4 AND 6
        AND try_cast(regexp_extract(FacilitySection, '^ *[0-9]+ *$') AS INTEGER) BETWEEN 1 AND 36
        AND try_cast(regexp_extract(FacilityLegalSubdivision, '^ *[0-9]+ *$') AS INTEGER)
            BETWEEN 1 AND 16,
        false
    ) AS on_grid,
    CASE WHEN isfinite(Volume) THEN Volume END AS finite_volume,
    finite_volume::DECIMAL(24, 8) AS amount
FROM volumetrics
