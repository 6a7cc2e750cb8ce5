-- The front page's counters for every choice of OS and app.
-- uses: flagged_segments
SELECT grouping(os) = 1 AS all_os, grouping(app_id) = 1 AS all_apps, os, app_id, count(*) AS flags,
       count(*) FILTER (cpi_chg_pct >= 10) AS cpi_up, count(*) FILTER (cpi_chg_pct <= -10) AS cpi_down,
       count(*) FILTER (abs(dnu_chg_pct) >= 10) AS dnu_moves
FROM flagged_segments
GROUP BY CUBE (os, app_id)
