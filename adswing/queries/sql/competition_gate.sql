-- Whether media prices point to competition.
-- uses: market_comparison, all_details
SELECT region, os, app_id,
       coalesce(client_cpm_chg_pct >= 10 AND client_cpm_chg_pct > market_cpm_chg_pct, false) AS cpm_above_market,
       coalesce(rising, 0) AS rising_media, cpm_above_market OR rising_media >= 2 AS competition
FROM market_comparison
LEFT JOIN (SELECT region, os, app_id, count(*) AS rising
           FROM all_details
           WHERE detail_type = 'media' AND curr_share >= 5 AND cpm_chg_pct >= 10
           GROUP BY ALL) USING (region, os, app_id)
