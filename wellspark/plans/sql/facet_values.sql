SELECT *, row_number() OVER (PARTITION BY facet ORDER BY facet_value)::INTEGER AS position
FROM (
    SELECT 'formation' AS facet, formation AS facet_value FROM deal_screener
    UNION
    SELECT 'region', region FROM deal_screener
    UNION
    SELECT 'operator_size_bucket', operator_size_bucket FROM deal_screener
)
WHERE facet_value IS NOT NULL
