-- The first seven pieces of evidence of each segment, without their sentences.
-- uses: flagged_segments, operation_evidence, best_driver, event_rollup, cost_mechanism
WITH lines AS (
    SELECT region, os, app_id, 0 AS slot, 'scale' AS evidence_kind, NULL::VARCHAR AS dim_name, NULL::DOUBLE AS share,
           cpi_chg_pct, NULL::VARCHAR AS code
    FROM flagged_segments
    UNION ALL
    SELECT region, os, app_id, position, 'exit', dim_name, prev_share, NULL, effect FROM operation_evidence
    UNION ALL
    SELECT region, os, app_id, 2 + list_position(['event', 'campaign', 'media', 'creative', 'bundle'], detail_type),
           detail_type, dim_name, curr_share, cpi_chg_pct,
           (SELECT mechanism FROM cost_mechanism c
            WHERE c.region = b.region AND c.os = b.os AND c.app_id = b.app_id
              AND c.detail_type = 'media' AND b.detail_type = 'media' AND c.dim_name IS NOT DISTINCT FROM b.dim_name)
    FROM best_driver b
    LEFT JOIN (SELECT region, os, app_id, count(*) AS events FROM event_rollup GROUP BY ALL) USING (region, os, app_id)
    WHERE detail_type <> 'event' OR events > 1 OR abs(b.share_chg_pp) >= 2
)
SELECT region, os, app_id, row_number() OVER (PARTITION BY region, os, app_id ORDER BY slot)::INT AS position,
       evidence_kind, dim_name, share, cpi_chg_pct, code
FROM lines
QUALIFY position <= 7
