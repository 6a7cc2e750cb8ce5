-- Each material member's rates.
-- uses: member_comparison
SELECT region, os, app_id, detail_type, dim_name, dim_sub, dim_extra,
       prev_cpi, curr_cpi, prev_cpm, curr_cpm, prev_ipm, curr_ipm
FROM member_comparison
