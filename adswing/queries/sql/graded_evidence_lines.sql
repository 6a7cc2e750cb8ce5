-- Each flag's graded evidence in reading order, without its sentences.
-- uses: market_comparison, budget_change, all_details, evidence_grade, edit_confirmation
WITH members AS (
    SELECT region, os, app_id, 'driver' AS finding, detail_type, dim_name, dim_sub, dim_extra FROM best_driver
    UNION ALL
    SELECT region, os, app_id, 'exit', detail_type, dim_name, dim_sub, dim_extra FROM suspected_exit
), proofs AS (
    SELECT region, os, app_id, finding, detail_type, true AS consistent,
           last(edit_id ORDER BY edited_at, edit_id) AS edit_id
    FROM members m
    JOIN edit_confirmation c USING (region, os, app_id, detail_type, dim_name, dim_sub)
    WHERE m.dim_extra IS NOT DISTINCT FROM c.dim_extra
      AND CASE finding WHEN 'exit' THEN took_effect AND intent = 'down' ELSE explains END
    GROUP BY ALL
), lines(region, os, app_id, slot, step, line_kind, detail_type, dim_name, grade, edit_id) AS (
    SELECT region, os, app_id, IF(finding = 'exit', 4, 5),
           list_position(['campaign', 'media', 'creative', 'bundle'], detail_type), finding, detail_type, dim_name,
           CASE WHEN edit_id IS NOT NULL THEN 'confirmed'
                WHEN finding = 'exit' AND mode <> 'volume' THEN 'likely' ELSE 'correlated' END, edit_id
    FROM evidence_grade
    JOIN flagged_segments USING (region, os, app_id)
    LEFT JOIN proofs USING (region, os, app_id, finding, detail_type, consistent)
    UNION ALL
    SELECT region, os, app_id, 1, 1, 'scale', NULL, NULL, NULL, NULL FROM flagged_segments
    UNION ALL
    SELECT region, os, app_id, 2, 1, 'market', NULL, NULL, NULL, NULL FROM market_comparison
    WHERE market_cpi_chg_pct IS NOT NULL OR market_cpm_chg_pct IS NOT NULL
    UNION ALL
    SELECT region, os, app_id, 3, rank, 'budget', detail_type, dim_name, NULL, NULL
    FROM budget_change JOIN all_details USING (region, os, app_id, dim_sub)
    WHERE detail_type = 'campaign' AND dim_name = campaign_name AND finding <> 'steady'
)
SELECT region, os, app_id, row_number() OVER (PARTITION BY region, os, app_id ORDER BY slot, step)::INT AS position,
       line_kind, detail_type, dim_name, grade, edit_id
FROM lines
