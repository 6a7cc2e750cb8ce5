-- Each leading campaign's logged budget change, or its spend signal.
-- uses: all_details, match_edits
WITH budgets AS (
    SELECT region, os, app_id, dim_name, dim_sub, count(*) AS edits,
           first(old_value ORDER BY edited_at, edit_id) AS budget_from,
           last(new_value ORDER BY edited_at, edit_id) AS budget_to, max(edited_at) AS last_edited_at
    FROM match_edits
    WHERE complete AND object_type = 'campaign' AND field = 'budget'
    GROUP BY ALL
)
SELECT region, os, app_id, dim_name AS campaign_name, dim_sub, prev_spend, curr_spend,
       coalesce(edits, 0) AS budget_edits,
       CASE WHEN edits > 0 THEN 'budget_changed'
            WHEN prev_spend <= 0 THEN 'scale_up_signal'
            WHEN (curr_spend / prev_spend - 1) * 100 >= 10 THEN 'scale_up_signal'
            WHEN (curr_spend / prev_spend - 1) * 100 <= -10 THEN 'scale_down_signal'
            ELSE 'steady' END AS finding,
       budget_from, budget_to, last_edited_at
FROM all_details
LEFT JOIN budgets USING (region, os, app_id, dim_name, dim_sub)
WHERE detail_type = 'campaign'
