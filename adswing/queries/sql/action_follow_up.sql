-- Each advised cut against the week that followed.
-- over: earlier weeks
-- uses: recommended_actions, campaign_bridge, dated_objects, cutting_edits, conform_feed, segment_comparison
WITH kinds(action, detail_type) AS (
    VALUES ('cut_campaign_budget', 'campaign'), ('reduce_media', 'media'), ('reduce_bundle', 'bundle'),
           ('replace_creative', 'creative')
), spends AS (
    SELECT region, os, app_id, kind AS detail_type, name AS target,
           coalesce(sum(spend) FILTER (date_utc <= curr_end), 0) AS earlier,
           coalesce(sum(spend) FILTER (date_utc > curr_end), 0) AS later
    FROM dated_objects
    JOIN periods ON date_utc BETWEEN curr_start AND curr_end + 7
    JOIN campaign_bridge ON title = campaign_name
    GROUP BY ALL
), cuts AS (
    SELECT region, os, app_id, detail_type, target, count(*) AS edits
    FROM cutting_edits JOIN periods ON edit_date BETWEEN curr_end + 2 AND curr_end + 7
    GROUP BY ALL
), costs AS (
    SELECT region, os, app_id, coalesce(sum(spend), 0)::DOUBLE / nullif(sum(dnu), 0)::DOUBLE AS next_cpi
    FROM conform_feed JOIN periods ON p_date BETWEEN curr_end + 1 AND curr_end + 7
    GROUP BY ALL
)
SELECT region, os, app_id, action, target, detail_type,
       coalesce(earlier, 0)::DOUBLE AS before_spend, coalesce(later, 0)::DOUBLE AS after_spend,
       coalesce(edits, 0) AS logged_cuts,
       CASE WHEN earlier > 0 AND later * 10 <= earlier * 9 THEN IF(edits > 0, 'logged_and_fell', 'fell_only')
            ELSE IF(edits > 0, 'logged_only', 'neither') END AS outcome,
       (next_cpi / nullif(curr_cpi, 0) - 1) * 100 AS seg_cpi_chg_pct
FROM recommended_actions
JOIN kinds USING (action)
JOIN segment_comparison USING (region, os, app_id)
LEFT JOIN spends USING (region, os, app_id, detail_type, target)
LEFT JOIN cuts USING (region, os, app_id, detail_type, target)
LEFT JOIN costs USING (region, os, app_id)
WHERE target IS NOT NULL
