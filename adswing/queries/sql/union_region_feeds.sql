-- The region feed rows that the trigger works from.
-- uses: tag_period
SELECT region || '|' || os || '|' || app_id AS segment_key, region, os, app_id, p_date, period_tag, spend, dnu
FROM tag_period
WHERE coalesce(spend, dnu) IS NOT NULL
