-- Each flag's actions by priority.
-- uses: flag_texts, market_comparison, best_driver, all_details
WITH segments AS (
    SELECT f.*, cpi_gap_pp, mode = 'volume' AND dnu_chg_pct > 0 AND spend_chg_pct >= 10 AS scaling,
           cpi_chg_pct > 0 AND market_cpi_chg_pct > 0 AS market_up
    FROM flag_texts f
    JOIN market_comparison m ON [f.region, f.os, f.app_id] IS NOT DISTINCT FROM [m.region, m.os, m.app_id]
), members AS (
    SELECT b.*, scaling, b.cpi_chg_pct >= 10 AS costly,
           (curr_installs / nullif(curr_clicks, 0) / nullif(prev_installs / nullif(prev_clicks, 0), 0) - 1) * 100 AS cvr
    FROM best_driver b
    JOIN segments USING (region, os, app_id)
    LEFT JOIN all_details USING (region, os, app_id, detail_type, rank)
), actions(segment, slot, action, target) AS (
    SELECT [region, os, app_id], 1, 'cut_event_budget', dim_name FROM members
    WHERE detail_type = 'event' AND costly AND NOT scaling
    UNION ALL SELECT [region, os, app_id], 2, 'cut_campaign_budget', dim_name FROM members
    WHERE detail_type = 'campaign' AND costly AND NOT scaling
    UNION ALL SELECT [region, os, app_id], 3, 'review_spend_cut', NULL FROM segments
    WHERE dnu_chg_pct < 0 AND spend_chg_pct <= -10
    UNION ALL SELECT [region, os, app_id], 4, 'reduce_costly_traffic', NULL FROM segments
    WHERE dnu_chg_pct < 0 AND cpi_chg_pct >= 10
    UNION ALL SELECT [region, os, app_id], 5, 'reduce_media', dim_name FROM members
    WHERE detail_type = 'media' AND (costly OR cpm_chg_pct >= 10)
    UNION ALL SELECT [region, os, app_id], 6, 'reduce_bundle', dim_name FROM members
    WHERE detail_type = 'bundle' AND (costly OR cpm_chg_pct >= 10)
    UNION ALL SELECT [region, os, app_id], 7, 'replace_creative', dim_name FROM members
    WHERE detail_type = 'creative' AND costly AND (ipm_chg_pct <= -10 OR cvr <= -10)
    UNION ALL SELECT [region, os, app_id], 8, 'note_market_up', NULL FROM segments WHERE market_up
    UNION ALL SELECT [region, os, app_id], 9, 'hold_budget', NULL FROM segments
    WHERE market_up AND abs(cpi_gap_pp) <= 5 AND NOT scaling
    UNION ALL SELECT [region, os, app_id], 10, 'keep_scaling', NULL FROM segments WHERE scaling
)
SELECT region, os, app_id, row_number() OVER (PARTITION BY region, os, app_id ORDER BY slot)::INT AS priority,
       coalesce(action, 'monitor') AS action, target
FROM segments
LEFT JOIN actions ON segment IS NOT DISTINCT FROM [region, os, app_id]
