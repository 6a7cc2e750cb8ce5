-- The Monday report's digest, without its summary sentence.
-- over: weeks
-- uses: flagged_segments, client_summary, all_details, evidence_grade
WITH grades AS (
    SELECT region, os, app_id, count(*) FILTER (grade = 'confirmed') AS confirmed,
           count(*) FILTER (grade = 'likely') AS likely, count(*) FILTER (grade = 'correlated') AS correlated
    FROM evidence_grade
    GROUP BY ALL
)
SELECT f.region, f.os, f.app_id, (SELECT curr_end + 2 FROM periods) AS run_date, mode, cpi_chg_pct, dnu_chg_pct,
       dnu_factor, cpi_cause, event_name, media_name, market_cpi_chg_pct, cpi_gap_pp, actions,
       coalesce(members, 0) AS detail_rows,
       coalesce(confirmed, 0) AS confirmed, coalesce(likely, 0) AS likely, coalesce(correlated, 0) AS correlated
FROM flagged_segments f
LEFT JOIN (SELECT region, os, app_id, count(*) AS members FROM all_details GROUP BY ALL) USING (region, os, app_id)
LEFT JOIN grades USING (region, os, app_id)
JOIN client_summary c ON [f.region, f.os, f.app_id] IS NOT DISTINCT FROM [c.region, c.os, c.app_id]
