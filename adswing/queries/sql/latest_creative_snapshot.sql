-- The snapshot in force on the week's Saturday and on the Monday after it.
WITH in_force AS (
    SELECT as_of, max(snapshot_date) AS snapshot_date
    FROM (SELECT unnest([curr_end, curr_end + 2]) AS as_of FROM periods)
    JOIN creative_snapshot ON snapshot_date <= as_of
    GROUP BY ALL
)
SELECT DISTINCT as_of, snapshot_date, snapshot_date = as_of AS partial_day, s.* EXCLUDE (snapshot_date)
FROM in_force
JOIN creative_snapshot s USING (snapshot_date)
