-- The spending events of the flags that aren't to keep scaling, each with its allowance.
-- uses: event_rollup, recommended_actions
SELECT region, os, app_id, event_name, curr_spend::DECIMAL(20, 2) AS spend, spend * 0.2 AS allowance,
       CASE WHEN curr_installs > 0 THEN curr_cpi END AS cpi,
       bool_or(action = 'cut_event_budget' AND target = event_name) AS to_cut
FROM event_rollup
JOIN recommended_actions USING (region, os, app_id)
WHERE curr_spend > 0
GROUP BY region, os, app_id, event_name, curr_spend, curr_installs, curr_cpi
HAVING NOT bool_or(action = 'keep_scaling')
