-- Every titled fact of both periods as a member of each kind.
WITH members AS (
    SELECT campaign.title AS campaign_name, 'campaign' AS detail_type, campaign.title AS dim_name,
           coalesce(campaign.payout_event, campaign.kpi_actions, 'n/a') AS dim_sub, NULL::VARCHAR AS dim_extra,
           date_utc, gross_spend_usd, installs, impressions, clicks
    FROM delivery_core
    UNION ALL
    SELECT campaign.title, 'media', exchange, 'exchange', NULL, date_utc, gross_spend_usd, installs, impressions, clicks
    FROM delivery_core
    UNION ALL
    SELECT campaign.title, 'creative', coalesce(creative.group_title, creative.title, creative.id, '(unknown)'),
           coalesce(creative.format, '(unknown)'), coalesce(creative.inventory_format, '(unknown)'),
           date_utc, gross_spend_usd, installs, impressions, clicks
    FROM delivery_creative
    UNION ALL
    SELECT campaign.title, 'bundle', coalesce(publisher.app_market_bundle, '(unknown)'), 'bundle', NULL,
           date_utc, gross_spend_usd, installs, impressions, clicks
    FROM delivery_publisher
)
SELECT campaign_name, detail_type, dim_name, dim_sub, dim_extra, date_utc,
       CASE WHEN date_utc >= curr_start THEN 'current' ELSE 'previous' END AS period_tag,
       gross_spend_usd AS spend, installs, impressions, clicks
FROM members
JOIN periods ON date_utc BETWEEN prev_start AND curr_end
WHERE campaign_name IS NOT NULL
