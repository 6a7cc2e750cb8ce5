-- The parts of each flag's headline, without the sentence itself.
-- uses: flag_texts
SELECT region, os, app_id,
       CASE WHEN mode = 'up' THEN 'cpi_rose' WHEN mode = 'down' THEN 'cpi_improved'
            WHEN dnu_chg_pct > 0 THEN 'dnu_rose' ELSE 'dnu_fell' END AS headline_code,
       CASE mode WHEN 'volume' THEN amounts[3] ELSE costs[1] END AS before_text,
       CASE mode WHEN 'volume' THEN amounts[4] ELSE costs[2] END AS after_text,
       CASE mode WHEN 'volume' THEN changes[2] ELSE changes[3] END AS change_text,
       CASE mode WHEN 'volume' THEN volume_code END AS volume_code
FROM flag_texts
