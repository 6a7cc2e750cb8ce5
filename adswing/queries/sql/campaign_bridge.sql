-- The campaigns that spent in each flagged segment.
-- uses: flagged_segments, active_campaigns, top_segments
SELECT DISTINCT segment_key, region, os, app_id, campaign_name, t.position IS NOT NULL AS is_top
FROM flagged_segments
JOIN active_campaigns USING (region, os, app_id)
LEFT JOIN top_segments t USING (region, os, app_id)
