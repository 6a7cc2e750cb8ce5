-- Delivery per flagged segment, member and period.
-- uses: project_dimension, campaign_bridge
SELECT region, os, app_id, detail_type, dim_name, dim_sub, dim_extra, period_tag,
       coalesce(sum(spend), 0)::DOUBLE AS spend, coalesce(sum(installs), 0)::BIGINT AS installs,
       coalesce(sum(impressions), 0)::BIGINT AS impressions, coalesce(sum(clicks), 0)::BIGINT AS clicks
FROM project_dimension
JOIN campaign_bridge USING (campaign_name)
GROUP BY ALL
