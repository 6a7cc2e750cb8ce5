-- Members and events with the figures that their score rests on.
-- uses: all_details, event_rollup, flagged_segments
WITH members AS (
    SELECT *, coalesce(cpm_chg_pct, 0) AS cpm, coalesce(ipm_chg_pct, 0) AS ipm FROM all_details
    UNION ALL BY NAME
    SELECT * EXCLUDE (event_name), 'event' AS detail_type, event_name AS dim_name, 'event' AS dim_sub, '' AS dim_extra,
           0 AS cpm, 0 AS ipm
    FROM event_rollup
)
SELECT m.*, mode,
       coalesce(curr_share, 0) AS weight, coalesce(share_chg_pp, 0) AS shift, coalesce(m.cpi_chg_pct, 0) AS cpi,
       CASE mode
           WHEN 'up' THEN 2 * weight + 3 * greatest(shift, 0) + 0.45 * greatest(cpi, 0)
                          + 0.35 * greatest(cpm, 0) - 0.35 * least(ipm, 0)
           WHEN 'down' THEN 2 * weight - 1.5 * least(shift, 0) - 0.45 * least(cpi, 0)
                            - 0.35 * least(cpm, 0) + 0.35 * greatest(ipm, 0)
           ELSE weight + 2 * abs(shift) END AS score
FROM members m
JOIN flagged_segments USING (region, os, app_id)
