-- The eligible segments that moved, unrounded.
-- uses: eligible_segments
SELECT * FROM eligible_segments WHERE abs(cpi_chg_pct) >= 10 OR abs(dnu_chg_pct) >= 10
