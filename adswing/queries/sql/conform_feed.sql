-- Both region feeds in one shape, at any date.
SELECT region, 'Android' AS os, app_id::VARCHAR AS app_id, p_date, spend, TRY_CAST(dnu AS DECIMAL(18, 6)) AS dnu
FROM android_region_daily
UNION ALL
SELECT region, 'iOS', app_id::VARCHAR, p_date, rebate_cost_daily_avg,
       TRY_CAST(bs_ios_dc_new_user_daily_avg AS DECIMAL(18, 6))
FROM ios_region_daily
