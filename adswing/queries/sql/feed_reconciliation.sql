-- Each segment's region feed against the sum of its campaigns.
-- uses: union_region_feeds, union_campaign_feeds
WITH r AS (
    SELECT [region, os, app_id, period_tag] AS id, coalesce(sum(spend), 0) AS spend, coalesce(sum(dnu), 0) AS dnu
    FROM union_region_feeds
    GROUP BY ALL
), c AS (
    SELECT [region, os, app_id, period_tag] AS id, coalesce(sum(spend), 0) AS spend, coalesce(sum(dnu), 0) AS dnu
    FROM union_campaign_feeds
    GROUP BY ALL
)
SELECT coalesce(r.id, c.id)[1] AS region, coalesce(r.id, c.id)[2] AS os,
       coalesce(r.id, c.id)[3] AS app_id, coalesce(r.id, c.id)[4] AS period_tag,
       r.spend::DOUBLE AS region_spend, c.spend::DOUBLE AS campaign_spend,
       r.dnu::DOUBLE AS region_dnu, c.dnu::DOUBLE AS campaign_dnu,
       CASE WHEN c.id IS NULL THEN 'region_only' WHEN r.id IS NULL THEN 'campaign_only'
            WHEN 100 * abs(r.spend - c.spend) > abs(r.spend) THEN 'spend_differs'
            WHEN 100 * abs(r.dnu - c.dnu) > abs(r.dnu) THEN 'dnu_differs' ELSE 'agrees' END AS status
FROM r
FULL JOIN c ON r.id IS NOT DISTINCT FROM c.id
