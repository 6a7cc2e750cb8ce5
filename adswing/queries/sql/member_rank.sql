-- Each material member's rank.
-- uses: member_comparison
SELECT region, os, app_id, detail_type, dim_name, dim_sub, dim_extra, rank, prev_spend, curr_spend
FROM member_comparison
