-- How each member's CPI moved.
-- uses: all_details
SELECT region, os, app_id, detail_type, dim_name, dim_sub, dim_extra,
       cpi_chg_pct, cpm_chg_pct, ipm_chg_pct, share_chg_pp,
       CASE WHEN cpi_chg_pct >= 10 THEN coalesce(nullif(concat_ws('_',
                CASE WHEN cpm_chg_pct >= 10 THEN 'price_up' END,
                CASE WHEN ipm_chg_pct <= -10 THEN 'efficiency_down' END), ''), 'mix_cost_up')
            WHEN cpi_chg_pct <= -10 THEN coalesce(nullif(concat_ws('_',
                CASE WHEN cpm_chg_pct <= -10 THEN 'price_down' END,
                CASE WHEN ipm_chg_pct >= 10 THEN 'efficiency_up' END), ''), 'mix_cost_down')
            WHEN abs(share_chg_pp) >= 5 THEN 'share_shift'
            ELSE 'not_anomalous' END AS mechanism
FROM all_details
