-- Each segment's line of ln(new users) on ln(spend).
-- uses: conform_feed
WITH days AS (
    SELECT region, os, app_id, p_date, sum(spend)::DOUBLE AS spent, sum(dnu)::DOUBLE AS users
    FROM conform_feed
    WHERE p_date IS NOT NULL
    GROUP BY ALL
)
SELECT region, os, app_id, count(*) AS usable_days,
       CASE WHEN count(DISTINCT spent) = 1 THEN NULL WHEN count(DISTINCT users) = 1 THEN 0
            ELSE covar_pop(ln(spent), ln(users)) / var_pop(ln(spent)) END AS elasticity,
       avg(ln(users)) - elasticity * avg(ln(spent)) AS intercept
FROM days
WHERE spent > 0 AND users > 0
GROUP BY region, os, app_id
HAVING count(*) >= 14
