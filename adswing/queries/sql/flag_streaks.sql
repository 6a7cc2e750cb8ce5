-- Runs of consecutive weeks flagged in one direction.
-- uses: weekly_flags
WITH marked AS (
    SELECT *, (lag(run_date) OVER w = run_date - 7 AND lag(direction) OVER w = direction) IS NOT TRUE AS opens
    FROM weekly_flags
    WINDOW w AS (PARTITION BY region, os, app_id ORDER BY run_date)
), started AS (
    SELECT *, max(run_date) FILTER (opens) OVER (PARTITION BY region, os, app_id ORDER BY run_date) AS first_run
    FROM marked
)
SELECT region, os, app_id, first_run, max(run_date) AS last_run, direction, count(*) AS weeks,
       first(prev_cpi ORDER BY run_date) AS start_cpi, last(curr_cpi ORDER BY run_date) AS end_cpi,
       first(prev_dnu ORDER BY run_date) AS start_dnu, last(curr_dnu ORDER BY run_date) AS end_dnu
FROM started
GROUP BY ALL
