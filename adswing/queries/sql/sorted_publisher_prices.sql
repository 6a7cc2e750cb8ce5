-- All publisher prices of each campaign and period, in ascending order.
-- uses: project_dimension
SELECT campaign_name, period_tag, list_sort(list(spend::DOUBLE / impressions * 1000)) AS prices
FROM project_dimension
WHERE detail_type = 'bundle' AND spend > 0 AND impressions > 0
GROUP BY ALL
