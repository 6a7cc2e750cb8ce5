-- Each country's cost per new user by week.
-- over: weeks
-- uses: union_region_feeds, union_campaign_feeds, scan_delivery_facts
WITH bi AS (
    SELECT region, period_tag, sum(spend)::DOUBLE AS bi_spend, sum(dnu)::DOUBLE AS dnu
    FROM union_region_feeds
    GROUP BY ALL
), delivery AS (
    SELECT region, period_tag, sum(spend)::DOUBLE AS delivery_spend
    FROM (SELECT DISTINCT region, period_tag, campaign_name FROM union_campaign_feeds WHERE campaign_name <> '')
    JOIN scan_delivery_facts USING (campaign_name, period_tag)
    GROUP BY ALL
)
SELECT bi.region, bi.period_tag AS week_tag, bi_spend, delivery_spend, dnu,
       coalesce(bi_spend, delivery_spend) / nullif(dnu, 0) AS cpi,
       CASE WHEN cpi IS NULL THEN 'none' WHEN bi_spend IS NULL THEN 'delivery' ELSE 'bi' END AS cpi_source
FROM bi
LEFT JOIN delivery d ON d.region IS NOT DISTINCT FROM bi.region AND d.period_tag = bi.period_tag
