-- Each complete matched edit against its member's delivery in the week before and after.
-- uses: match_edits, edit_intents, project_dimension, campaign_bridge, flagged_segments
WITH facts AS (
    SELECT [region, os, app_id, detail_type, dim_name, dim_sub, dim_extra] AS member, date_utc, spend, installs
    FROM project_dimension JOIN campaign_bridge USING (campaign_name)
), sums AS (
    SELECT region, os, app_id, detail_type, dim_name, dim_sub, dim_extra, edit_id, edited_at, intent,
           (edit_date - greatest(edit_date - 7, prev_start))::INT AS before_days,
           (least(edit_date + 7, curr_end) - edit_date)::INT AS after_days,
           coalesce(sum(spend) FILTER (edit_date - date_utc BETWEEN 1 AND 7), 0) AS earlier,
           coalesce(sum(spend) FILTER (date_utc - edit_date BETWEEN 1 AND 7), 0) AS later,
           sum(installs) FILTER (edit_date - date_utc BETWEEN 1 AND 7) AS earlier_installs,
           sum(installs) FILTER (date_utc - edit_date BETWEEN 1 AND 7) AS later_installs
    FROM match_edits
    JOIN edit_intents USING (edit_id)
    JOIN periods ON complete
    LEFT JOIN facts ON member IS NOT DISTINCT FROM [region, os, app_id, detail_type, dim_name, dim_sub, dim_extra]
    GROUP BY ALL
)
SELECT s.* EXCLUDE (earlier, later, earlier_installs, later_installs),
       earlier::DOUBLE AS before_spend, later::DOUBLE AS after_spend,
       before_spend / nullif(earlier_installs, 0) AS before_cpi, after_spend / nullif(later_installs, 0) AS after_cpi,
       least(before_days, after_days) > 0 AND later * before_days <> earlier * after_days AND CASE intent
           WHEN 'up' THEN 10 * later * before_days >= (10 * earlier + abs(earlier)) * after_days
           WHEN 'down' THEN 10 * later * before_days <= (10 * earlier - abs(earlier)) * after_days
           ELSE false END AS took_effect,
       took_effect AND coalesce(CASE mode
           WHEN 'up' THEN after_cpi > before_cpi
           WHEN 'down' THEN after_cpi < before_cpi
           ELSE intent = CASE sign(dnu_chg_pct) WHEN 1 THEN 'up' WHEN -1 THEN 'down' END END, false) AS explains
FROM sums s
JOIN flagged_segments USING (region, os, app_id)
