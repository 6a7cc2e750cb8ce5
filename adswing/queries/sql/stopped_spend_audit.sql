-- What each stopped object spent while it was meant to be off.
-- uses: setting_history, dated_objects
WITH days AS (
    SELECT edit_id, campaign_name, object_type, object_name, valid_from, valid_to, date_utc,
           date_utc > make_timestamp(epoch_us(valid_from))::DATE
               AND coalesce(date_utc < make_timestamp(epoch_us(valid_to))::DATE, true) AS is_off,
           sum(spend) AS spend, sum(installs) AS installs
    FROM setting_history
    LEFT JOIN dated_objects ON kind = object_type AND name = object_name
                           AND title = CASE object_type WHEN 'campaign' THEN object_name ELSE campaign_name END
    WHERE field = 'status' AND new_value IN ('paused', 'blocked', 'removed')
      AND object_type IN ('campaign', 'media', 'creative', 'bundle')
    GROUP BY ALL
)
SELECT edit_id, campaign_name, object_type, object_name, valid_from, valid_to,
       coalesce(sum(spend) FILTER (is_off), 0)::DOUBLE AS leaked_spend,
       coalesce(sum(installs) FILTER (is_off), 0)::BIGINT AS leaked_installs,
       count(*) FILTER (is_off AND spend > 0) AS leak_days,
       max(date_utc) FILTER (is_off AND spend > 0) AS last_leak_date,
       CASE WHEN count(date_utc) = 0 THEN 'unmatched' WHEN leak_days > 0 THEN 'leaking' ELSE 'held' END AS verdict
FROM days
GROUP BY edit_id, campaign_name, object_type, object_name, valid_from, valid_to
