WITH flows AS (
    SELECT
        ReportingFacilityID AS facility_id,
        ProductionMonth AS production_month,
        coalesce(sum(amount) FILTER (ActivityID IN ('PROD', 'REC')), 0) AS inflow,
        coalesce(sum(amount), 0) - inflow AS outflow
    FROM facility_lines
    WHERE ReportingFacilityID IS NOT NULL
        AND product_family = 'gas'
        AND ActivityID IN ('PROD', 'REC', 'DISP', 'FUEL', 'FLARE', 'VENT', 'INJ')
    GROUP BY facility_id, production_month
)
SELECT
    facility_id,
    production_month,
    inflow::DOUBLE AS inflow_e3m3,
    outflow::DOUBLE AS outflow_e3m3,
    CASE WHEN inflow = outflow THEN 0 ELSE round(
        ((inflow - outflow) / greatest(abs(inflow), abs(outflow)))::DECIMAL(38, 12), 4
    ) END::DOUBLE AS unaccounted_share,
    abs(unaccounted_share) <= 0.05 AS balanced
FROM flows
