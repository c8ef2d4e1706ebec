SELECT
    count(*) AS wells,
    count(DISTINCT operator_baid) AS operators,
    avg(deal_score::DECIMAL(18, 1)) AS avg_deal_score,
    sum(recent_boe_per_day::DECIMAL(24, 1))::DOUBLE AS total_boe_per_day,
    avg(latitude) AS center_latitude,
    avg(longitude) AS center_longitude
FROM shortlist
