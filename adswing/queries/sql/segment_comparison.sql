-- Each segment's changes, and whether it is large enough to judge.
-- uses: segment_cpi
SELECT *,
       (curr_spend / nullif(prev_spend, 0) - 1) * 100 AS spend_chg_pct,
       (curr_dnu / nullif(prev_dnu, 0) - 1) * 100 AS dnu_chg_pct,
       (curr_cpi / nullif(prev_cpi, 0) - 1) * 100 AS cpi_chg_pct,
       least(prev_spend, curr_spend) >= 100 AND least(prev_dnu, curr_dnu) > 0 AS eligible
FROM segment_cpi
