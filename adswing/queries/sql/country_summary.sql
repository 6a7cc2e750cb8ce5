-- Each flagged country's own changes and the segments that added most to them, without its sentence.
-- uses: country_totals, country_contribution, primary_cause, flagged_segments
WITH leads AS (
    SELECT c.*, count(*) FILTER (flagged) AS flags,
           first({'os': os, 'app_id': app_id, 'points': dnu_points} ORDER BY abs(dnu_points) DESC, os, app_id)
               FILTER (dnu_points * dnu_chg_pct > 0) AS dnu,
           first({'os': os, 'app_id': app_id, 'points': cpi_points} ORDER BY abs(cpi_points) DESC, os, app_id)
               FILTER (cpi_points * cpi_chg_pct > 0) AS cpi
    FROM country_totals c
    JOIN country_contribution s ON s.region IS NOT DISTINCT FROM c.region
    GROUP BY ALL
), causes AS (
    SELECT [f.region, f.os, f.app_id] AS segment, sign(cpi_chg_pct) AS way, cpi_cause
    FROM flagged_segments f
    JOIN primary_cause c ON [f.region, f.os, f.app_id] IS NOT DISTINCT FROM [c.region, c.os, c.app_id]
)
SELECT region, flags, prev_spend, curr_spend, prev_dnu, curr_dnu, dnu_chg_pct, prev_cpi, curr_cpi, cpi_chg_pct,
       CASE WHEN prev_cpi > 0 AND curr_cpi > 0 AND greatest(prev_cpi, curr_cpi) / least(prev_cpi, curr_cpi)
                 > greatest(prev_spend, curr_spend) / nullif(least(prev_spend, curr_spend), 0)
            THEN 'cpi' ELSE 'spend' END AS dnu_factor,
       cpi_cause, dnu.os AS dnu_os, dnu.app_id AS dnu_app_id, dnu.points AS dnu_points,
       cpi.os AS cpi_os, cpi.app_id AS cpi_app_id, cpi.points AS cpi_points
FROM leads
LEFT JOIN causes ON segment IS NOT DISTINCT FROM [region, cpi.os, cpi.app_id] AND way = sign(cpi_chg_pct)
WHERE flags > 0
