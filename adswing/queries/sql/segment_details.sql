-- Every flag with its drill-down rows, or with one empty row.
-- uses: all_details, flagged_segments
SELECT f.region, f.os, f.app_id, mode, trigger_metric, f.prev_cpi AS seg_prev_cpi, f.cpi_chg_pct AS seg_cpi_chg_pct,
       rank IS NOT NULL AS has_details, detail_type, rank, dim_name, dim_sub, dim_extra,
       d.prev_spend, d.curr_spend, d.prev_cpi, d.curr_cpi, d.cpi_chg_pct
FROM flagged_segments f
LEFT JOIN all_details d USING (region, os, app_id)
