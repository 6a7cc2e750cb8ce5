-- The largest stopped member per segment and kind whose cost fits the move.
-- uses: with_segment_context, member_status
SELECT region, os, app_id, detail_type, dim_name, dim_sub, dim_extra, rank, mode,
       prev_spend, curr_spend, prev_share, prev_cpi, seg_prev_cpi
FROM with_segment_context
SEMI JOIN (SELECT * FROM member_status WHERE status = 'exited') USING (region, os, app_id, detail_type, rank)
WHERE detail_type <> 'media' AND (prev_spend >= 100 OR prev_share >= 1) AND prev_cpi > 0 AND seg_prev_cpi > 0
  AND CASE mode WHEN 'up' THEN prev_cpi <= seg_prev_cpi * 0.9 ELSE prev_cpi >= seg_prev_cpi * 1.1 END
QUALIFY row_number() OVER (PARTITION BY region, os, app_id, detail_type ORDER BY prev_spend DESC, rank) = 1
