-- The flags of iOS, of the leading app, and of that app on Android.
-- uses: flagged_segments
WITH filters(filter_name, wanted_os, wanted_app) AS (
    SELECT 'ios', 'iOS', NULL::VARCHAR
    UNION ALL SELECT 'lead_app', NULL, app_id FROM flagged_segments WHERE position = 1
    UNION ALL SELECT 'android_lead_app', 'Android', app_id FROM flagged_segments WHERE position = 1
)
SELECT filter_name, region, os, app_id,
       row_number() OVER (PARTITION BY filter_name ORDER BY f.position)::INT AS position,
       trigger_metric, curr_spend, cpi_chg_pct, dnu_chg_pct
FROM flagged_segments f
JOIN filters ON (wanted_os IS NULL OR os = wanted_os) AND (wanted_app IS NULL OR app_id = wanted_app)
