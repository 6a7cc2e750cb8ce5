-- Groups of segments connected through shared campaigns, by plain reachability.
-- uses: active_campaigns
WITH RECURSIVE links AS (
    SELECT DISTINCT region, os, app_id, region || '|' || os || '|' || app_id AS segment, campaign_name
    FROM active_campaigns
    WHERE region IS NOT NULL AND app_id IS NOT NULL
), reach(segment, other) AS (
    SELECT segment, segment FROM links
    UNION
    SELECT r.segment, b.segment FROM reach r JOIN links a ON a.segment = r.other JOIN links b USING (campaign_name)
), grouped AS (
    SELECT * FROM links JOIN (SELECT segment, min(other) AS group_key FROM reach GROUP BY ALL) USING (segment)
)
SELECT DISTINCT region, os, app_id, group_key,
       count(DISTINCT segment) OVER (PARTITION BY group_key) AS group_segments,
       count(DISTINCT campaign_name) OVER (PARTITION BY group_key) AS group_campaigns
FROM grouped
