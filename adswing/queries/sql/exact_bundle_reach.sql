-- The true number of publisher apps that each flagged segment bought from.
-- uses: campaign_bridge
SELECT region, os, app_id,
       count(DISTINCT publisher.app_market_bundle) FILTER (date_utc < curr_start) AS prev_bundles,
       count(DISTINCT publisher.app_market_bundle) FILTER (date_utc >= curr_start) AS curr_bundles,
       count(DISTINCT publisher.app_market_bundle) AS all_bundles
FROM delivery_publisher
JOIN periods ON date_utc BETWEEN prev_start AND curr_end
JOIN campaign_bridge ON campaign.title = campaign_name
WHERE gross_spend_usd > 0 AND publisher.app_market_bundle <> ''
GROUP BY ALL
