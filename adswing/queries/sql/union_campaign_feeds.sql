-- The campaign feed rows of both periods, marking those of an active campaign.
SELECT region, os, app_id::VARCHAR AS app_id, p_date,
       CASE WHEN p_date >= curr_start THEN 'current' ELSE 'previous' END AS period_tag,
       campaign_name, spend, dnu,
       coalesce(campaign_name, '') <> '' AND coalesce(spend, 0) > 0 AS active
FROM (SELECT region, 'Android' AS os, app_id, p_date, campaign_name, spend, TRY_CAST(dnu AS DECIMAL(18, 6)) AS dnu
      FROM android_campaign_daily
      UNION ALL
      SELECT region, 'iOS', app_id, p_date, campaign_name, rebate_cost_daily_avg,
             TRY_CAST(bs_ios_dc_new_user_daily_avg AS DECIMAL(18, 6))
      FROM ios_campaign_daily)
JOIN periods ON p_date BETWEEN prev_start AND curr_end
