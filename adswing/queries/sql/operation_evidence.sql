-- The first two suspected exits of each segment.
-- uses: suspected_exit
SELECT region, os, app_id,
       row_number() OVER (PARTITION BY region, os, app_id
                          ORDER BY list_position(['bundle', 'creative', 'campaign'], detail_type))::INT AS position,
       detail_type, dim_name, prev_spend, prev_share, prev_cpi,
       CASE mode WHEN 'down' THEN 'high_cost_exit' WHEN 'up' THEN 'low_cost_exit' ELSE 'exit_unclear' END AS effect
FROM suspected_exit
QUALIFY position <= 2
