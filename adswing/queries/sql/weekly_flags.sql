-- The trigger for every finished week against the week before.
-- uses: conform_feed, data_coverage
WITH weeks AS (
    SELECT region, os, app_id, p_date - dayofweek(p_date)::INT AS sunday,
           sum(spend)::DOUBLE AS spend, sum(dnu)::DOUBLE AS dnu
    FROM conform_feed
    GROUP BY ALL
), judged AS (
    SELECT *, spend / dnu AS cpi FROM weeks WHERE spend >= 100 AND dnu > 0
), pairs AS (
    SELECT c.*, p.spend AS old_spend, p.dnu AS old_dnu, p.cpi AS old_cpi,
           (c.cpi / p.cpi - 1) * 100 AS cpi_move, (c.dnu / p.dnu - 1) * 100 AS dnu_move
    FROM judged c
    JOIN judged p ON p.sunday = c.sunday - 7 AND p.os = c.os
                 AND p.region IS NOT DISTINCT FROM c.region AND p.app_id IS NOT DISTINCT FROM c.app_id
)
SELECT sunday + 8 AS run_date, sunday AS curr_start, sunday + 6 AS curr_end, region, os, app_id,
       round(old_spend * 100) / 100 AS prev_spend, round(spend * 100) / 100 AS curr_spend,
       round(old_dnu * 100) / 100 AS prev_dnu, round(dnu * 100) / 100 AS curr_dnu,
       round(old_cpi * 10000) / 10000 AS prev_cpi, round(cpi * 10000) / 10000 AS curr_cpi,
       round(cpi_move * 10) / 10 + 0 AS cpi_chg_pct, round(dnu_move * 10) / 10 + 0 AS dnu_chg_pct,
       CASE WHEN abs(cpi_move) < 10 THEN 'DNU' WHEN abs(dnu_move) < 10 THEN 'CPI'
            ELSE 'CPI & DNU' END AS trigger_metric,
       CASE WHEN cpi_move >= 10 THEN 'cpi_up' WHEN cpi_move <= -10 THEN 'cpi_down'
            WHEN dnu_move > 0 THEN 'dnu_up' ELSE 'dnu_down' END AS direction,
       CASE WHEN abs(cpi_chg_pct) < 10 THEN 'volume' WHEN cpi_chg_pct > 0 THEN 'up' ELSE 'down' END AS mode
FROM pairs
WHERE (abs(cpi_move) >= 10 OR abs(dnu_move) >= 10) AND sunday + 6 <= (SELECT min(common_date) FROM data_coverage)
