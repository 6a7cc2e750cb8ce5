-- How far each region feed reaches.
WITH feeds AS (
    SELECT 'Android' AS os, max(p_date) AS latest_date,
           count(DISTINCT p_date) FILTER (p_date BETWEEN prev_start AND curr_end) AS days_present
    FROM android_region_daily, periods
    UNION ALL
    SELECT 'iOS', max(p_date), count(DISTINCT p_date) FILTER (p_date BETWEEN prev_start AND curr_end)
    FROM ios_region_daily, periods
)
SELECT *,
       (SELECT CASE WHEN count(latest_date) = 2 THEN min(latest_date) END FROM feeds) AS common_date,
       (SELECT count(*) = 2 FROM feeds JOIN periods ON latest_date >= curr_end) AS covered
FROM feeds
