-- Each material member's shift in spend share.
-- uses: member_comparison
SELECT region, os, app_id, detail_type, dim_name, dim_sub, dim_extra, share_chg_pp FROM member_comparison
