-- Every dated, titled fact under the name of each object that it belongs to.
SELECT * FROM (
    SELECT campaign.title AS title, unnest(['campaign', 'media']) AS kind, unnest([campaign.title, exchange]) AS name,
           date_utc, gross_spend_usd AS spend, installs
    FROM delivery_core
    UNION ALL
    SELECT campaign.title, 'creative', coalesce(creative.group_title, creative.title, creative.id, '(unknown)'),
           date_utc, gross_spend_usd, installs
    FROM delivery_creative
    UNION ALL
    SELECT campaign.title, 'bundle', coalesce(publisher.app_market_bundle, '(unknown)'),
           date_utc, gross_spend_usd, installs
    FROM delivery_publisher)
WHERE title IS NOT NULL AND date_utc IS NOT NULL
