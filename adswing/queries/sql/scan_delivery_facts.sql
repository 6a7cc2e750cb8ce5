-- The titled core facts of both periods, flattened.
SELECT date_utc, CASE WHEN date_utc >= curr_start THEN 'current' ELSE 'previous' END AS period_tag,
       campaign.title AS campaign_name, campaign.payout_event AS payout_event, campaign.kpi_actions AS kpi_actions,
       exchange, gross_spend_usd AS spend, installs, impressions, clicks
FROM delivery_core
JOIN periods ON date_utc BETWEEN prev_start AND curr_end
WHERE campaign.title IS NOT NULL
