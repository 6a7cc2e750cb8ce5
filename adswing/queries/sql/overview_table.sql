-- Every flag as a display row.
-- uses: flag_texts
SELECT region, os, app_id, position, trigger_metric,
       '$' || amounts[1] || ' → $' || amounts[2] AS spend_text, changes[1] AS spend_chg_text, classes[1] AS spend_class,
       amounts[4] AS dnu_text, changes[2] AS dnu_chg_text, classes[2] AS dnu_class,
       costs[1] || ' → ' || costs[2] AS cpi_text, changes[3] AS cpi_chg_text, classes[3] AS cpi_class,
       concat('seg-', replace(segment_key, '|', '-')) AS anchor
FROM flag_texts
