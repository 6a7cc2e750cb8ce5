-- Each planned event's spend before and after the week's moves.
-- over: weeks
-- uses: plannable_events, budget_moves
WITH changed AS (
    SELECT region, os, app_id, event_name, cpi, spend,
           sum(CASE event_name WHEN to_event THEN amount WHEN from_event THEN -amount ELSE 0 END) AS net
    FROM plannable_events
    LEFT JOIN budget_moves USING (region, os, app_id)
    GROUP BY ALL
)
SELECT (SELECT curr_end + 2 FROM periods) AS run_date, region, os, app_id, event_name, cpi AS curr_cpi,
       spend::DOUBLE AS curr_spend, net::DOUBLE AS change, (spend + net)::DOUBLE AS planned_spend
FROM changed
