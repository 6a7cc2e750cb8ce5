-- How many days with each kind of edit have a change of spend in their direction.
-- uses: spend_shifts, logged_changes
WITH edits AS (
    SELECT object_type, field, intent, e.campaign_name, edit_date,
           bool_or(abs(shift_date - edit_date) <= 3) AS is_near, bool_or(shift_date - edit_date IN (0, 1)) AS at_once
    FROM logged_changes e
    JOIN periods ON edit_date BETWEEN prev_start + 2 AND curr_end - 2
    LEFT JOIN spend_shifts s ON s.campaign_name = e.campaign_name AND (after_daily > before_daily) = (intent = 'up')
    GROUP BY ALL
)
SELECT object_type, field, intent, count(*) AS logged, count(*) FILTER (is_near) AS near,
       count(*) FILTER (at_once) AS on_the_day
FROM edits
GROUP BY ALL
