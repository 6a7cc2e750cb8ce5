-- The mean net changes of the days with a single kind of edit.
-- uses: matched_control_lift, edit_intents
WITH kinds AS (
    SELECT DISTINCT {'campaign': campaign_name, 'day': make_timestamp(epoch_us(edited_at))::DATE,
                     'region': region, 'os': os} AS edit_day, object_type, field, intent
    FROM edit_history
    JOIN edit_intents USING (edit_id)
), days AS (
    SELECT object_type, field, intent,
           ln(cpi_ratio / control_cpi_ratio) AS cpi, ln(installs_ratio / control_installs_ratio) AS installs
    FROM matched_control_lift
    JOIN (SELECT * FROM kinds QUALIFY count(*) OVER (PARTITION BY edit_day) = 1)
      ON edit_day IS NOT DISTINCT FROM {'campaign': campaign_name, 'day': edit_date, 'region': region, 'os': os}
)
SELECT object_type, field, intent, count(*) AS edit_days, count(cpi) AS measured,
       100 * (exp(avg(cpi)) - 1) AS net_cpi_pct,
       (100 + net_cpi_pct) * stddev_samp(cpi) / sqrt(measured) AS cpi_error_pp,
       100 * (exp(avg(installs)) - 1) AS net_installs_pct,
       (100 + net_installs_pct) * stddev_samp(installs) / sqrt(measured) AS installs_error_pp
FROM days
GROUP BY object_type, field, intent
