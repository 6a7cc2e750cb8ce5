-- Each usable edit as a span of its setting.
-- uses: edit_intents
WITH edits AS (
    SELECT DISTINCT * FROM edit_history
    WHERE edited_at IS NOT NULL AND object_type || object_name || field IS NOT NULL
)
SELECT edit_id, region, os, app_id::VARCHAR AS app_id, campaign_name, object_type, object_name, field,
       (row_number() OVER setting)::INT AS version, old_value, new_value,
       edited_at AS valid_from, lead(edited_at) OVER setting AS valid_to,
       coalesce(old_value <> lag(new_value) OVER setting, false) AS broken_chain, intent
FROM edits
JOIN edit_intents USING (edit_id)
WINDOW setting AS (PARTITION BY region, os, app_id, campaign_name, object_type, object_name, field
                   ORDER BY edited_at, edit_id)
