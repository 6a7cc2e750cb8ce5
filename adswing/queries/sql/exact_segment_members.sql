-- Both periods' sums per flagged segment and member, with spend still decimal.
-- uses: exact_campaign_members, campaign_bridge
SELECT region, os, app_id, detail_type, dim_name, dim_sub, dim_extra,
       sum(prev_spend) AS prev_spend, sum(curr_spend) AS curr_spend,
       sum(COLUMNS('^.*_(installs|impressions|clicks)$'))::BIGINT AS "\0"
FROM exact_campaign_members
JOIN campaign_bridge USING (campaign_name)
GROUP BY ALL
