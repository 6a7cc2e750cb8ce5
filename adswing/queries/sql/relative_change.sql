-- Each segment's percent changes.
-- uses: segment_comparison
SELECT region, os, app_id, spend_chg_pct, cpi_chg_pct, dnu_chg_pct FROM segment_comparison
