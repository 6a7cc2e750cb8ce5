-- The day on which each suspected exit's daily spend fell to a trickle, by trying every day.
-- uses: suspected_exit, campaign_bridge, project_dimension
WITH exits AS (
    SELECT region, os, app_id, detail_type, dim_name, dim_sub, dim_extra,
           [region, os, app_id, detail_type, dim_name, dim_sub, dim_extra] AS series
    FROM suspected_exit
), days AS (
    SELECT [region, os, app_id, detail_type, dim_name, dim_sub, dim_extra] AS series, date_utc,
           coalesce(sum(spend), 0) AS spend
    FROM project_dimension
    JOIN campaign_bridge USING (campaign_name)
    GROUP BY ALL
), starts AS (
    SELECT series, min(date_utc) AS first_day FROM days WHERE spend > 0 GROUP BY ALL
), splits AS (
    SELECT series, stop_date, stop_date - first_day AS days_before, curr_end - stop_date + 1 AS days_after,
           sum(spend) FILTER (date_utc < stop_date) AS spent_before, sum(spend) AS spent
    FROM starts
    JOIN (SELECT series, date_utc + 1 AS stop_date FROM days WHERE spend > 0) USING (series)
    JOIN days USING (series)
    JOIN periods ON stop_date <= curr_end - 2
    WHERE date_utc >= first_day
    GROUP BY ALL
), stops AS (
    SELECT series, stop_date, spent_before::DOUBLE / days_before AS before_daily,
           (spent - spent_before)::DOUBLE / days_after AS after_daily
    FROM splits
    WHERE spent_before >= 30 AND 100 * (spent - spent_before) * days_before <= 5 * spent_before * days_after
    QUALIFY row_number() OVER (PARTITION BY series
        ORDER BY spent_before * (days_before + days_after) - spent * days_before DESC, stop_date) = 1
)
SELECT * EXCLUDE (series) FROM exits LEFT JOIN stops USING (series)
