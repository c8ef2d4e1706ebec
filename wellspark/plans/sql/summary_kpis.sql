SELECT
    count(*) AS wells_screened,
    count(DISTINCT operator_baid) AS operators_screened,
    round(favg(deal_score)::DECIMAL(38, 10), 1)::DOUBLE AS avg_deal_score
FROM deal_screener
