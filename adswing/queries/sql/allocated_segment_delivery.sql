-- Delivery per segment, with shared campaigns split by BI spend.
-- uses: active_campaigns, scan_delivery_facts
WITH weights AS (
    SELECT region, os, app_id, period_tag, campaign_name,
           sum(spend)::DOUBLE / (sum(sum(spend)) OVER (PARTITION BY period_tag, campaign_name))::DOUBLE AS weight
    FROM active_campaigns
    WHERE region IS NOT NULL AND app_id IS NOT NULL
    GROUP BY region, os, app_id, period_tag, campaign_name
), delivery AS (
    SELECT campaign_name, period_tag, sum(spend)::DOUBLE AS spent, sum(installs) AS won
    FROM scan_delivery_facts
    GROUP BY ALL
)
SELECT region, os, app_id, period_tag, count(*) AS campaigns,
       sum(weight * coalesce(spent, 0)) AS spend, sum(weight * coalesce(won, 0)) AS installs
FROM weights
LEFT JOIN delivery USING (campaign_name, period_tag)
GROUP BY ALL
