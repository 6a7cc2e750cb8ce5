-- The question that each flag's diagnosis answers.
-- uses: flagged_segments
SELECT region, os, app_id, cpi_chg_pct, mode FROM flagged_segments
