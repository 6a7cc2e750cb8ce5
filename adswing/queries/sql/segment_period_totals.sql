-- Spend and new users per segment and period.
-- uses: union_region_feeds
SELECT region, os, app_id, period_tag, coalesce(sum(spend), 0)::DOUBLE AS spend, coalesce(sum(dnu), 0)::DOUBLE AS dnu
FROM union_region_feeds
GROUP BY ALL
