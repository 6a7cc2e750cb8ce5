-- What set off each flag.
-- uses: fluctuation_trigger
SELECT region, os, app_id,
       CASE WHEN abs(cpi_chg_pct) < 10 THEN 'DNU' WHEN abs(dnu_chg_pct) < 10 THEN 'CPI' ELSE 'CPI & DNU' END
           AS trigger_metric,
       CASE WHEN cpi_chg_pct >= 10 THEN 'cpi_up' WHEN cpi_chg_pct <= -10 THEN 'cpi_down'
            WHEN dnu_chg_pct > 0 THEN 'dnu_up' ELSE 'dnu_down' END AS direction
FROM fluctuation_trigger
