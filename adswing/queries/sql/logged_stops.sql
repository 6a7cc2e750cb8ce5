-- Each logged pause, block and removal that names a whole object.
SELECT * FROM (
    SELECT edit_id, CASE object_type WHEN 'campaign' THEN object_name ELSE campaign_name END AS campaign_name,
           object_type AS detail_type, object_name AS dim_name, make_timestamp(epoch_us(edited_at))::DATE AS stopped_on
    FROM edit_history
    WHERE field = 'status' AND new_value IN ('paused', 'blocked', 'removed')
      AND object_type IN ('campaign', 'media', 'creative', 'bundle'))
WHERE campaign_name || dim_name IS NOT NULL
