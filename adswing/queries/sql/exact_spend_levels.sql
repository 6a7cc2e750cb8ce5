-- Each campaign's days cut into levels. The best cut of every prefix is found in turn, and then followed back.
-- uses: dated_objects
WITH RECURSIVE spending AS (
    SELECT title, date_utc, sum(spend) AS spend
    FROM dated_objects JOIN periods ON date_utc BETWEEN prev_start AND curr_end
    WHERE kind = 'campaign' GROUP BY ALL HAVING sum(spend) > 0
), calendar AS (
    SELECT title, prev_start AS first_day, unnest(range(curr_end - prev_start + 1))::INT AS day
    FROM (SELECT DISTINCT title FROM spending), periods
), days AS (
    SELECT c.title, day, first_day + day AS date_utc, coalesce(spend, 0) AS spent,
           floor(1000 * ln(1 + spent::DOUBLE))::BIGINT AS x
    FROM calendar c LEFT JOIN spending s ON s.title = c.title AND s.date_utc = first_day + day
), weekdays AS (
    SELECT day % 7 AS weekday, floor(median(excess))::BIGINT AS excess
    FROM (SELECT day, x - median(x) OVER week AS excess FROM days
          WINDOW week AS (PARTITION BY title ORDER BY day ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
          QUALIFY sum((x > 0)::INT) OVER week = 7)
    GROUP BY day % 7
), series AS (
    SELECT title, len(xs) AS n,
           [coalesce(list_sort(xs[i:i + 2])[2], xs[1])
            FOR i IN [greatest(least(d, len(xs) - 2), 1) FOR d IN range(len(xs))]] AS smooth,
           list_sort([abs(xs[i] - xs[i + 1]) FOR i IN range(1, len(xs)) IF xs[i] > 0 AND xs[i + 1] > 0]) AS steps
    FROM (SELECT title, list(IF(x > 0, greatest(x - coalesce(excess, 0), 1), 0) ORDER BY day) AS xs
          FROM days LEFT JOIN weekdays ON weekday = day % 7 GROUP BY title)
), prefixes AS (
    SELECT title, 0 AS stop, [{'cost': 0::HUGEINT, 'cut': 0::BIGINT}] AS best FROM series
    UNION ALL
    SELECT title, stop + 1, list_append(best, list_min([
        {'cost': best[cut + 1].cost + 16 * (greatest(steps[len(steps) // 2 + 1], 50) ** 2)::BIGINT
                 - list_sum(smooth[cut + 1:stop + 1]) * list_sum(smooth[cut + 1:stop + 1]) // (stop + 1 - cut),
         'cut': cut}
        FOR cut IN list_prepend(0, range(2, stop))]))
    FROM prefixes JOIN series USING (title) WHERE stop < n
), levels AS (
    SELECT title, best, best[-1].cut AS cut, n AS stop FROM prefixes JOIN series USING (title) WHERE prefixes.stop = n
    UNION ALL
    SELECT title, best, best[cut + 1].cut, cut FROM levels WHERE cut > 0
)
SELECT title AS campaign_name, min(date_utc) AS level_start, count(*)::INT AS days, sum(spent) AS spend
FROM levels JOIN days USING (title)
WHERE day >= cut AND day < stop
GROUP BY title, cut
