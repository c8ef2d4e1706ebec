WITH sides AS (
    SELECT
        ActivityID, ProductionMonth, ReportingFacilityID, FromToID, product_family,
        round(sum(coalesce(amount, 0)), 1)::DOUBLE AS total
    FROM facility_lines
    WHERE ReportingFacilityID IS NOT NULL AND FromToID IS NOT NULL
    GROUP BY ALL
),
sent (production_month, sender_id, receiver_id, product_family, sent_volume) AS (
    SELECT ProductionMonth, ReportingFacilityID, FromToID, product_family, total
    FROM sides
    WHERE ActivityID = 'DISP'
),
received (production_month, sender_id, receiver_id, product_family, received_volume) AS (
    SELECT ProductionMonth, FromToID, ReportingFacilityID, product_family, total
    FROM sides
    WHERE ActivityID = 'REC'
)
SELECT
    *,
    CASE
        WHEN sent_volume = received_volume THEN 'matched'
        WHEN sent_volume <> received_volume THEN 'mismatched'
        WHEN sent_volume IS NULL THEN 'received_only'
        ELSE 'sent_only'
    END AS status
FROM sent
FULL JOIN received USING (production_month, sender_id, receiver_id, product_family)
