SELECT *
FROM serving_view
WHERE deal_score >= 50 AND liquids_cut >= 0 AND recent_boe_per_day >= 0
