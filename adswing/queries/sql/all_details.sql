-- The twelve leading members of each kind, rounded. Adding 0 removes the sign of a zero.
-- uses: member_comparison
SELECT * REPLACE (
           round(prev_spend * 100) / 100 + 0 AS prev_spend, round(curr_spend * 100) / 100 + 0 AS curr_spend,
           round(prev_share * 100) / 100 + 0 AS prev_share, round(curr_share * 100) / 100 + 0 AS curr_share,
           round(share_chg_pp * 100) / 100 + 0 AS share_chg_pp,
           round(prev_cpi * 10000) / 10000 + 0 AS prev_cpi, round(curr_cpi * 10000) / 10000 + 0 AS curr_cpi,
           round(prev_cpm * 10000) / 10000 + 0 AS prev_cpm, round(curr_cpm * 10000) / 10000 + 0 AS curr_cpm,
           round(prev_ipm * 10000) / 10000 + 0 AS prev_ipm, round(curr_ipm * 10000) / 10000 + 0 AS curr_ipm,
           round(cpi_chg_pct * 10) / 10 + 0 AS cpi_chg_pct, round(cpm_chg_pct * 10) / 10 + 0 AS cpm_chg_pct,
           round(ipm_chg_pct * 10) / 10 + 0 AS ipm_chg_pct)
FROM member_comparison
WHERE rank <= 12
