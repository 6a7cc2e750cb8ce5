-- The factor behind each flag's new users and the cause of its cost change.
-- uses: flagged_segments, competition_gate, best_driver
WITH causes AS (
    SELECT region, os, app_id, 'competition' AS cpi_cause, NULL::VARCHAR AS cause_kind, NULL::VARCHAR AS cause_name,
           'inf'::DOUBLE AS score, 0 AS place
    FROM competition_gate
    JOIN flagged_segments USING (region, os, app_id)
    WHERE competition AND mode = 'up'
    UNION ALL
    SELECT region, os, app_id, cause, detail_type, dim_name, score, place
    FROM best_driver
    JOIN (VALUES ('event', 'event_mix', 1), ('media', 'media_cost', 2), ('bundle', 'media_cost', 3),
                 ('creative', 'creative_efficiency', 4)) kinds(detail_type, cause, place) USING (detail_type)
)
SELECT region, os, app_id,
       CASE WHEN least(prev_cpi, curr_cpi) > 0
                 AND greatest(prev_cpi / curr_cpi, curr_cpi / prev_cpi)
                     > greatest(prev_spend / curr_spend, curr_spend / prev_spend)
            THEN 'cpi' ELSE 'spend' END AS dnu_factor,
       cpi_cause, cause_kind, cause_name
FROM flagged_segments
LEFT JOIN causes USING (region, os, app_id)
QUALIFY row_number() OVER (PARTITION BY region, os, app_id ORDER BY score DESC, place) = 1
