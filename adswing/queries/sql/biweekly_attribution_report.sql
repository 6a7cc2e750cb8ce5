-- The two-week report's digest, without its headline.
-- uses: flagged_segments, top_segments, top_details, segment_diagnosis
WITH flags AS (
    SELECT f.*, t.position IS NOT NULL AS drilled
    FROM flagged_segments f
    LEFT JOIN top_segments t ON [f.region, f.os, f.app_id] IS NOT DISTINCT FROM [t.region, t.os, t.app_id]
), explained AS (
    SELECT * EXCLUDE (mode)
    FROM segment_diagnosis
    JOIN (SELECT region, os, app_id, count(*) AS members FROM top_details GROUP BY ALL) USING (region, os, app_id)
)
SELECT region, os, app_id, (SELECT curr_end FROM periods) AS curr_end, position, trigger_metric,
       cpi_chg_pct, dnu_chg_pct, mode, drilled, coalesce(members, 0) AS detail_rows,
       event_driver, campaign_driver, media_driver, creative_driver, bundle_driver,
       coalesce(reason_kinds, 'overall') AS reason_kinds, coalesce(evidence_kinds, 'scale') AS evidence_kinds
FROM flags
LEFT JOIN explained USING (region, os, app_id)
