-- The best-scoring member per segment and kind.
-- uses: scored_members
WITH candidates AS (
    SELECT * FROM scored_members
    QUALIFY CASE WHEN max(curr_spend) OVER (PARTITION BY region, os, app_id, detail_type) > 0
                 THEN curr_spend > 0 ELSE prev_spend > 0 END
)
SELECT region, os, app_id, detail_type, dim_name, dim_sub, dim_extra, rank, mode, score,
       prev_spend, curr_spend, curr_share, share_chg_pp, cpi_chg_pct, cpm_chg_pct, ipm_chg_pct
FROM candidates
QUALIFY row_number() OVER (PARTITION BY region, os, app_id, detail_type ORDER BY score DESC, rank) = 1
