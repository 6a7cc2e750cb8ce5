-- What moved each flagged segment's new users.
-- uses: flagged_segments
SELECT region, os, app_id, (curr_spend / prev_spend - 1) * 100 AS spend_chg_pct, cpi_chg_pct, dnu_chg_pct,
       CASE sign(dnu_chg_pct)
           WHEN -1 THEN CASE WHEN spend_chg_pct <= -10 AND cpi_chg_pct >= 5 THEN 'spend_cut_and_cpi_up'
                             WHEN spend_chg_pct <= -10 THEN 'spend_cut'
                             WHEN cpi_chg_pct >= 10 THEN 'cpi_up'
                             WHEN spend_chg_pct > 0 THEN 'extra_spend_offset'
                             ELSE 'decline_unexplained' END
           WHEN 1 THEN CASE WHEN spend_chg_pct >= 10 AND cpi_chg_pct <= 5 THEN 'spend_growth'
                            WHEN cpi_chg_pct <= -10 THEN 'cpi_down'
                            WHEN spend_chg_pct >= 10 THEN 'spend_growth_costlier'
                            ELSE 'growth_mixed' END
           ELSE 'flat' END AS volume_code
FROM flagged_segments
