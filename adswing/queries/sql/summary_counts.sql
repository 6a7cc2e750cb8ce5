-- The front page's counters.
-- uses: summary_by_filter
SELECT flags, cpi_up, cpi_down, dnu_moves FROM summary_by_filter WHERE all_os AND all_apps
