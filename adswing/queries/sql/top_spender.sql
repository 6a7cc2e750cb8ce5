-- The member with the most current spend per segment and kind.
-- uses: all_details
SELECT region, os, app_id, detail_type, dim_name, dim_sub, dim_extra, rank, curr_spend, curr_share
FROM all_details
QUALIFY row_number() OVER (PARTITION BY region, os, app_id, detail_type ORDER BY curr_spend DESC, rank) = 1
