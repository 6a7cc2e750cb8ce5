-- Each material member's spend shares.
-- uses: member_comparison
SELECT region, os, app_id, detail_type, dim_name, dim_sub, dim_extra, prev_share, curr_share FROM member_comparison
