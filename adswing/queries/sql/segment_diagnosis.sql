-- Each flag's diagnosis, without its sentences.
-- uses: flag_texts, all_details, best_driver, main_reasons, evidence_lines
WITH names AS (
    SELECT region, os, app_id,
           max(dim_name) FILTER (detail_type = 'event') AS event_driver,
           max(dim_name) FILTER (detail_type = 'campaign') AS campaign_driver,
           max(dim_name) FILTER (detail_type = 'media') AS media_driver,
           max(dim_name) FILTER (detail_type = 'creative') AS creative_driver,
           max(dim_name) FILTER (detail_type = 'bundle') AS bundle_driver
    FROM best_driver
    GROUP BY ALL
), reasons AS (
    SELECT [region, os, app_id] AS segment, string_agg(reason_kind, ',' ORDER BY position) AS reason_kinds
    FROM main_reasons
    GROUP BY ALL
), evidence AS (
    SELECT [region, os, app_id] AS segment, string_agg(evidence_kind, ',' ORDER BY position) AS evidence_kinds
    FROM evidence_lines
    GROUP BY ALL
)
SELECT f.region, f.os, f.app_id, mode, found IS NOT NULL AS has_details,
       event_driver, campaign_driver, media_driver, creative_driver, bundle_driver,
       reason_kinds, evidence_kinds, volume_code, scale_code
FROM flag_texts f
LEFT JOIN (SELECT DISTINCT region, os, app_id, true AS found FROM all_details) USING (region, os, app_id)
LEFT JOIN names USING (region, os, app_id)
JOIN reasons r ON r.segment IS NOT DISTINCT FROM [f.region, f.os, f.app_id]
JOIN evidence e ON e.segment IS NOT DISTINCT FROM [f.region, f.os, f.app_id]
