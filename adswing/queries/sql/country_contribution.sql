-- Each segment's points of its country's changes.
-- uses: segment_comparison, country_totals
SELECT s.region, os, app_id,
       coalesce(eligible AND (abs(s.cpi_chg_pct) >= 10 OR abs(s.dnu_chg_pct) >= 10), false) AS flagged,
       c.prev_cpi AS country_prev_cpi, c.curr_cpi AS country_curr_cpi,
       (s.curr_dnu - s.prev_dnu) / nullif(c.prev_dnu, 0) * 100 AS dnu_points,
       (s.curr_spend / nullif(c.prev_cpi, 0) - s.curr_dnu) / nullif(c.curr_dnu, 0) * 100
           - (s.prev_spend / nullif(c.prev_cpi, 0) - s.prev_dnu) / nullif(c.prev_dnu, 0) * 100 AS cpi_points
FROM segment_comparison s
JOIN country_totals c ON s.region IS NOT DISTINCT FROM c.region
