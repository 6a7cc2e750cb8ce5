-- The changes between neighbouring levels, each with the nearest edit in its direction.
-- uses: exact_spend_levels, logged_changes
WITH changes AS (
    SELECT b.campaign_name, b.level_start AS shift_date,
           CASE WHEN 20 * b.spend * a.days <= a.spend * b.days THEN 'stopped'
                WHEN 20 * a.spend * b.days <= b.spend * a.days THEN 'started'
                WHEN 10 * b.spend * a.days <= 9 * a.spend * b.days THEN 'scaled_down'
                WHEN 10 * b.spend * a.days >= 11 * a.spend * b.days THEN 'scaled_up' END AS change,
           a.spend::DOUBLE / a.days AS before_daily, b.spend::DOUBLE / b.days AS after_daily, b.days AS lasted_days
    FROM exact_spend_levels a
    JOIN exact_spend_levels b ON a.campaign_name = b.campaign_name AND a.level_start + a.days = b.level_start
    WHERE a.spend >= 30 OR b.spend >= 30
)
SELECT c.*, edit_id
FROM changes c
LEFT JOIN logged_changes e ON e.campaign_name = c.campaign_name AND abs(shift_date - edit_date) <= 3
    AND intent = IF(change IN ('started', 'scaled_up'), 'up', 'down')
WHERE change IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY c.campaign_name, shift_date ORDER BY abs(shift_date - edit_date), edit_id) = 1
