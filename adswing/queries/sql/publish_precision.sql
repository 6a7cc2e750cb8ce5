-- Every segment's comparison, rounded for print.
-- uses: segment_comparison
SELECT region, os, app_id,
       round(COLUMNS('^(prev|curr)_(spend|dnu)$') * 100) / 100 + 0 AS "\0",
       round(COLUMNS('^(prev|curr)_cpi$') * 10000) / 10000 + 0 AS "\0",
       round(COLUMNS('^.*_chg_pct$') * 10) / 10 + 0 AS "\0",
       eligible
FROM segment_comparison
