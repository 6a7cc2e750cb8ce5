-- Whether each member exited, is new or is ongoing.
-- uses: all_details
SELECT region, os, app_id, detail_type, dim_name, dim_sub, dim_extra, rank, prev_spend, curr_spend,
       CASE WHEN prev_spend >= 30 AND (curr_spend <= 1 OR curr_spend <= prev_spend * 0.05) THEN 'exited'
            WHEN curr_spend >= 30 AND (prev_spend <= 1 OR prev_spend <= curr_spend * 0.05) THEN 'new'
            ELSE 'ongoing' END AS status
FROM all_details
