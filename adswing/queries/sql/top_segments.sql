-- The hundred largest flagged segments, by their unrounded figures.
-- uses: fluctuation_trigger
SELECT region, os, app_id,
       row_number() OVER (ORDER BY curr_spend DESC, abs(cpi_chg_pct) DESC, region, os, app_id)::INT AS position,
       curr_spend, cpi_chg_pct, dnu_chg_pct
FROM fluctuation_trigger
QUALIFY position <= 100
