-- The ten leading members of each kind as display rows.
-- uses: all_details, member_status
WITH texts AS (
    SELECT d.*, status, coalesce(share_chg_pp, 0) AS shift,
           [replace(replace(replace(replace(replace(
                x, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;')
            FOR x IN [coalesce(d.dim_name, ''),
                      concat_ws(' · ', nullif(nullif(d.dim_sub, ''), 'NULL'), nullif(nullif(d.dim_extra, ''), 'NULL'))]
           ] AS labels,
           CASE status
               WHEN 'exited' THEN [printf('%.2f → exited', coalesce(x, 0)) FOR x IN [prev_cpi, prev_cpm, prev_ipm]]
               ELSE [printf('%.2f', coalesce(x, 0)) FOR x IN [curr_cpi, curr_cpm, curr_ipm]] END AS rates,
           [CASE WHEN status = 'new' THEN 'new' WHEN status = 'exited' OR x IS NULL THEN '-'
                 WHEN x = 0 THEN '0.0%' ELSE printf('%+.1f%%', x) END
            FOR x IN [cpi_chg_pct, cpm_chg_pct, ipm_chg_pct]] AS changes,
           [CASE WHEN x >= 10 THEN 'up' WHEN x <= -10 THEN 'down' ELSE 'flat' END
            FOR x IN [cpi_chg_pct, cpm_chg_pct, ipm_chg_pct, share_chg_pp]] AS classes
    FROM all_details d
    JOIN member_status USING (region, os, app_id, detail_type, rank)
    WHERE rank <= 10
)
SELECT region, os, app_id, detail_type, rank, labels[1] AS name, labels[2] AS subline, status,
       CASE WHEN abs(curr_spend) >= 1e6 THEN printf('$%.2fM', curr_spend / 1e6)
            WHEN abs(curr_spend) >= 1e3 THEN printf('$%.1fK', curr_spend / 1e3)
            ELSE printf('$%.0f', curr_spend) END AS spend_text,
       printf('%.1f%%', coalesce(curr_share, 0)) AS share_text,
       printf('%+.1fpp', shift) AS shift_text, classes[4] AS shift_class,
       '$' || rates[1] AS cpi_text, changes[1] AS cpi_chg_text, classes[1] AS cpi_class,
       '$' || rates[2] AS cpm_text, changes[2] AS cpm_chg_text, classes[2] AS cpm_class,
       rates[3] AS ipm_text, changes[3] AS ipm_chg_text, classes[3] AS ipm_class
FROM texts
