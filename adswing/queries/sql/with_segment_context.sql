-- The drill-down rows with their segment's mode, trigger and BI cost.
-- uses: all_details, flagged_segments
SELECT d.*, mode, trigger_metric, f.prev_cpi AS seg_prev_cpi, f.cpi_chg_pct AS seg_cpi_chg_pct
FROM all_details d
JOIN flagged_segments f USING (region, os, app_id)
