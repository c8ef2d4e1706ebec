SELECT
    facility_id,
    count(*) FILTER (produced > 0) AS producing_months,
    avg(emitted / produced) FILTER (produced > 0) AS emissions_intensity
FROM monthly_gas
GROUP BY ALL
