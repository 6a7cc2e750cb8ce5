-- How each campaign name links delivery to segments.
-- uses: active_campaigns
WITH bi AS (
    SELECT campaign_name, count(DISTINCT [region, os, app_id]) AS linked, sum(spend) AS spend
    FROM active_campaigns
    WHERE region IS NOT NULL AND app_id IS NOT NULL
    GROUP BY ALL
), delivery AS (
    SELECT campaign.title AS campaign_name, coalesce(sum(gross_spend_usd), 0) AS spend
    FROM delivery_core
    JOIN periods ON date_utc BETWEEN prev_start AND curr_end
    GROUP BY ALL
)
SELECT campaign_name, coalesce(linked, 0) AS segments,
       coalesce(bi.spend, 0)::DOUBLE AS bi_spend, coalesce(d.spend, 0)::DOUBLE AS delivery_spend,
       CASE WHEN linked IS NULL THEN 'delivery_only' WHEN d.spend IS NULL THEN 'bi_only'
            WHEN linked > 1 THEN 'shared' ELSE 'matched' END AS status,
       (CASE status WHEN 'shared' THEN d.spend * (linked - 1) ELSE 0 END)::DOUBLE AS overcredited_spend
FROM bi
FULL JOIN delivery d USING (campaign_name)
