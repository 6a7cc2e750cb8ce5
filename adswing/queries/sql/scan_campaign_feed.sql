-- The raw campaign feed rows of both periods.
SELECT f.*
FROM (SELECT *, 'android_campaign_daily' AS table_name FROM android_campaign_daily
      UNION ALL BY NAME
      SELECT *, 'ios_campaign_daily' AS table_name FROM ios_campaign_daily) f
JOIN periods ON p_date BETWEEN prev_start AND curr_end
