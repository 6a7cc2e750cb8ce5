-- The figures of each cohort group and of the whole cohort.
-- over: weeks
-- uses: cohort_cpi
WITH members AS (
    SELECT * FROM cohort_cpi UNION ALL SELECT * REPLACE ('all' AS cohort_group) FROM cohort_cpi
), delivery AS (
    SELECT cohort_group, week_tag, sum(delivery_spend::DECIMAL(18, 6)) AS delivered
    FROM (SELECT DISTINCT cohort_group, week_tag, campaign_name, delivery_spend FROM members)
    GROUP BY ALL
), weeks AS (
    SELECT cohort_group, week_tag, sum(dnu::DECIMAL(18, 6))::DOUBLE AS users,
           coalesce(sum(bi_spend::DECIMAL(18, 6)), min(delivered))::DOUBLE AS spent
    FROM members
    JOIN delivery USING (cohort_group, week_tag)
    GROUP BY ALL
)
SELECT cohort_group, p.spent AS prev_spend, c.spent AS curr_spend, p.users AS prev_dnu, c.users AS curr_dnu,
       prev_spend / nullif(prev_dnu, 0) AS prev_cpi, curr_spend / nullif(curr_dnu, 0) AS curr_cpi,
       (curr_dnu / nullif(prev_dnu, 0) - 1) * 100 AS dnu_chg_pct,
       (curr_cpi / nullif(prev_cpi, 0) - 1) * 100 AS cpi_chg_pct
FROM (SELECT * FROM weeks WHERE week_tag = 'previous') p
FULL JOIN (SELECT * FROM weeks WHERE week_tag = 'current') c USING (cohort_group)
