-- Per kind, how many days lie between the logged stops and the dated ones.
-- uses: dated_stops, logged_stops
WITH objects AS (
    SELECT campaign_name, detail_type, dim_name,
           min(least(abs(stop_date - stopped_on), abs(stop_date - stopped_on - 1))) AS days_off
    FROM logged_stops
    JOIN periods ON stopped_on BETWEEN prev_start AND curr_end - 3
    LEFT JOIN dated_stops USING (campaign_name, detail_type, dim_name)
    GROUP BY ALL
)
SELECT detail_type, count(*) AS logged, count(days_off) AS dated, count(*) FILTER (days_off <= 3) AS near,
       count(*) FILTER (days_off = 0) AS on_the_day, avg(days_off) AS mean_days_off
FROM objects
GROUP BY ALL
