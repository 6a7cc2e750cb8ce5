-- The grade of each driver and suspected exit.
-- uses: best_driver, suspected_exit, match_edits, flagged_segments
WITH claims AS (
    SELECT *, 'driver' AS finding FROM best_driver WHERE detail_type <> 'event'
    UNION ALL BY NAME
    SELECT *, 'exit' AS finding FROM suspected_exit
), judged AS (
    SELECT c.region, c.os, c.app_id, finding, detail_type, dim_name, c.mode,
           (SELECT count(*) FROM match_edits m
            WHERE complete AND m.region = c.region AND m.os = c.os AND m.app_id = c.app_id
              AND m.detail_type = c.detail_type AND m.dim_name = c.dim_name AND m.dim_sub = c.dim_sub
              AND m.dim_extra IS NOT DISTINCT FROM c.dim_extra) AS complete_edits,
           CASE WHEN c.mode = 'volume' THEN (c.curr_spend > c.prev_spend AND dnu_chg_pct > 0)
                                            OR (c.curr_spend < c.prev_spend AND dnu_chg_pct < 0)
                WHEN finding = 'exit' THEN true
                WHEN c.mode = 'up' THEN coalesce(c.cpi_chg_pct, 0) > 0
                ELSE coalesce(c.cpi_chg_pct, 0) < 0 END AS consistent
    FROM claims c
    JOIN flagged_segments USING (region, os, app_id)
)
SELECT * EXCLUDE (mode),
       CASE WHEN consistent AND complete_edits > 0 THEN 'confirmed'
            WHEN finding = 'exit' AND mode IN ('up', 'down') THEN 'likely' ELSE 'correlated' END AS grade
FROM judged
