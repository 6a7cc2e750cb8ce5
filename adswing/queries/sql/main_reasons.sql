-- The first three best drivers that pass their gates, else the overall reason.
-- uses: best_driver, scale_mechanism
WITH signed AS (
    SELECT *, CASE mode WHEN 'up' THEN 1 WHEN 'down' THEN -1 END AS way FROM best_driver
), passed AS (
    SELECT *, list_position(['campaign', 'media', 'creative', 'bundle'], detail_type) AS slot,
           row_number() OVER (PARTITION BY region, os, app_id ORDER BY slot) AS place
    FROM signed
    WHERE CASE detail_type
              WHEN 'event' THEN false
              WHEN 'campaign' THEN way IS NULL OR way * cpi_chg_pct >= 10
              WHEN 'media' THEN way * cpm_chg_pct >= 10 OR way * ipm_chg_pct <= -10 OR (way = 1 AND share_chg_pp >= 3)
              ELSE way * cpi_chg_pct >= 10 AND curr_share >= 5 END
    QUALIFY place <= 3
)
SELECT s.region, s.os, s.app_id, coalesce(place, 1)::INT AS position, coalesce(detail_type, 'overall') AS reason_kind,
       dim_name, dim_sub, scale_code
FROM scale_mechanism s
LEFT JOIN passed USING (region, os, app_id)
