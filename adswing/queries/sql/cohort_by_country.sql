-- The cohort's figures in each country.
-- over: weeks
-- uses: cohort_cpi, country_cpi
WITH weeks AS (
    SELECT region, week_tag, sum(dnu::DECIMAL(18, 6))::DOUBLE AS users,
           coalesce(sum(bi_spend::DECIMAL(18, 6)), sum(delivery_spend::DECIMAL(18, 6)))::DOUBLE AS spent
    FROM cohort_cpi
    GROUP BY ALL
), wide AS (
    SELECT region,
           max(spent) FILTER (week_tag = 'previous') AS prev_spend,
           max(spent) FILTER (week_tag = 'current') AS curr_spend,
           max(users) FILTER (week_tag = 'previous') AS prev_dnu,
           max(users) FILTER (week_tag = 'current') AS curr_dnu
    FROM weeks
    GROUP BY ALL
)
SELECT w.region, row_number() OVER (ORDER BY curr_spend DESC, w.region)::INT AS position,
       prev_spend, curr_spend, prev_dnu, curr_dnu,
       prev_spend / nullif(prev_dnu, 0) AS prev_cpi, curr_spend / nullif(curr_dnu, 0) AS curr_cpi,
       (curr_dnu / nullif(prev_dnu, 0) - 1) * 100 AS dnu_chg_pct,
       (curr_cpi / nullif(prev_cpi, 0) - 1) * 100 AS cpi_chg_pct,
       c.dnu AS country_dnu, curr_dnu / nullif(c.dnu, 0) * 100 AS dnu_share_pct, c.cpi AS country_cpi
FROM wide w
LEFT JOIN country_cpi c ON c.region IS NOT DISTINCT FROM w.region AND c.week_tag = 'current'
