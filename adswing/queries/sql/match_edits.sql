-- The edits that touched each drill-down member.
-- uses: all_details
WITH edits AS (
    SELECT DISTINCT e.* FROM edit_history e
    JOIN periods ON make_timestamp(epoch_us(edited_at))::DATE BETWEEN prev_start AND curr_end
)
SELECT d.region, d.os, d.app_id, detail_type, dim_name, dim_sub, dim_extra,
       edit_id, edited_at, object_type, object_name, field, old_value, new_value,
       field || old_value || new_value IS NOT NULL AS complete
FROM all_details d
JOIN edits e ON e.region = d.region AND e.os = d.os AND e.app_id::VARCHAR = d.app_id
WHERE (object_type = detail_type AND object_name = dim_name)
   OR (object_type = 'ad_group' AND detail_type = 'campaign' AND campaign_name = dim_name)
