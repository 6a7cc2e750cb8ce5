-- Each edit that was meant to turn delivery down, addressed to its segment and object.
-- uses: edit_intents
SELECT DISTINCT edit_id, edit_date, region, os, app_id::VARCHAR AS app_id,
       replace(object_type, 'ad_group', 'campaign') AS detail_type,
       CASE object_type WHEN 'ad_group' THEN campaign_name ELSE object_name END AS target
FROM edit_history
JOIN edit_intents USING (edit_id)
WHERE intent = 'down'
