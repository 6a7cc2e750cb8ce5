-- Defect counts of the seven report inputs.
WITH lines(table_name, day, unlinked, spend, whole_row) AS (
    SELECT 'android_region_daily', p_date, coalesce(region, '') = '' OR app_id IS NULL, spend, to_json(t)
    FROM android_region_daily t
    UNION ALL
    SELECT 'ios_region_daily', p_date, coalesce(region, '') = '' OR app_id IS NULL, rebate_cost_daily_avg, to_json(t)
    FROM ios_region_daily t
    UNION ALL
    SELECT 'android_campaign_daily', p_date,
           '' IN (coalesce(region, ''), coalesce(campaign_name, '')) OR app_id IS NULL, spend, to_json(t)
    FROM android_campaign_daily t
    UNION ALL
    SELECT 'ios_campaign_daily', p_date, '' IN (coalesce(region, ''), coalesce(campaign_name, '')) OR app_id IS NULL,
           rebate_cost_daily_avg, to_json(t)
    FROM ios_campaign_daily t
    UNION ALL
    SELECT 'delivery_core', date_utc, coalesce(campaign.title, '') = '', gross_spend_usd, to_json(t)
    FROM delivery_core t
    UNION ALL
    SELECT 'delivery_creative', date_utc, coalesce(campaign.title, '') = '', gross_spend_usd, to_json(t)
    FROM delivery_creative t
    UNION ALL
    SELECT 'delivery_publisher', date_utc, coalesce(campaign.title, '') = '', gross_spend_usd, to_json(t)
    FROM delivery_publisher t
)
SELECT table_name, count(whole_row) AS row_count, count(whole_row) - count(day) AS null_dates,
       count(*) FILTER (unlinked) AS missing_keys, count(whole_row) - count(spend) AS null_spend,
       count(*) FILTER (spend < 0) AS negative_spend, count(whole_row) - count(DISTINCT whole_row) AS repeated_rows,
       min(day) AS first_date, max(day) AS last_date
FROM (SELECT unnest(['android_region_daily', 'ios_region_daily', 'android_campaign_daily', 'ios_campaign_daily',
                     'delivery_core', 'delivery_creative', 'delivery_publisher']) AS table_name)
LEFT JOIN lines USING (table_name)
GROUP BY ALL
