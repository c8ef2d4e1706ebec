SELECT *
FROM deal_screener
