-- Each flag's figures as text, next to its rounded numbers and codes.
-- uses: flagged_segments, volume_mechanism, scale_mechanism
SELECT f.*, v.spend_chg_pct, volume_code, scale_code,
       [CASE WHEN abs(x) >= 1e6 THEN printf('%.2fM', x / 1e6) WHEN abs(x) >= 1e3 THEN printf('%.1fK', x / 1e3)
             ELSE printf('%.0f', x) END FOR x IN [prev_spend, curr_spend, prev_dnu, curr_dnu]] AS amounts,
       [printf('$%.2f', x) FOR x IN [prev_cpi, curr_cpi]] AS costs,
       [CASE WHEN x = 0 THEN '0.0%' ELSE printf('%+.1f%%', x) END
        FOR x IN [v.spend_chg_pct, f.dnu_chg_pct, f.cpi_chg_pct]] AS changes,
       [CASE WHEN abs(x) < 10 THEN 'flat' WHEN x > 0 THEN 'up' ELSE 'down' END
        FOR x IN [v.spend_chg_pct, f.dnu_chg_pct, f.cpi_chg_pct]] AS classes
FROM flagged_segments f
JOIN volume_mechanism v ON (f.region, f.os, f.app_id) IS NOT DISTINCT FROM (v.region, v.os, v.app_id)
JOIN scale_mechanism s ON (f.region, f.os, f.app_id) IS NOT DISTINCT FROM (s.region, s.os, s.app_id)
