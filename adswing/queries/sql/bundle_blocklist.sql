-- The costly publisher apps of each flagged segment.
-- uses: member_comparison, flagged_segments
SELECT region, os, app_id, dim_name AS bundle,
       row_number() OVER (PARTITION BY region, os, app_id ORDER BY m.curr_spend DESC, dim_name)::INT AS position,
       CASE WHEN curr_installs = 0 THEN 'no_installs' ELSE 'high_cpi' END AS reason,
       m.curr_spend, curr_installs, m.curr_cpi, f.curr_cpi AS seg_curr_cpi
FROM member_comparison m
JOIN flagged_segments f USING (region, os, app_id)
WHERE detail_type = 'bundle' AND m.curr_spend >= 30 AND dim_name NOT IN ('(unknown)', '')
  AND (curr_installs = 0 OR m.curr_cpi >= f.curr_cpi * 1.1)
