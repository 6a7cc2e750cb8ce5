-- Each cohort campaign's cost per new user by country and week.
-- over: weeks
-- uses: union_campaign_feeds, cohort_campaigns, scan_delivery_facts
WITH bi AS (
    SELECT region, campaign_name, period_tag, cohort_group, sum(spend)::DOUBLE AS bi_spend, sum(dnu)::DOUBLE AS dnu
    FROM union_campaign_feeds
    JOIN cohort_campaigns USING (campaign_name)
    GROUP BY ALL
), delivery AS (
    SELECT campaign_name, period_tag, sum(spend)::DOUBLE AS delivery_spend FROM scan_delivery_facts GROUP BY ALL
)
SELECT region, campaign_name, period_tag AS week_tag, cohort_group, bi_spend, delivery_spend,
       coalesce(bi_spend, delivery_spend) AS spend, dnu, spend / nullif(dnu, 0) AS cpi,
       CASE WHEN cpi IS NULL THEN 'none' WHEN bi_spend IS NULL THEN 'delivery' ELSE 'bi' END AS cpi_source
FROM bi
LEFT JOIN delivery USING (campaign_name, period_tag)
