-- This week's cohort campaigns with advice.
-- over: weeks
-- uses: cohort_cpi, country_cpi
SELECT c.region, c.campaign_name, c.cohort_group,
       row_number() OVER (PARTITION BY c.cohort_group
                          ORDER BY c.spend DESC, c.region, c.campaign_name)::INT AS position,
       c.spend AS curr_spend, c.dnu AS curr_dnu, p.cpi AS prev_cpi, c.cpi AS curr_cpi,
       (c.cpi / nullif(p.cpi, 0) - 1) * 100 AS cpi_chg_pct, k.cpi AS country_cpi,
       CASE c.cpi <= k.cpi WHEN true THEN 'scale' WHEN false THEN 'adjust' END AS advice
FROM cohort_cpi c
LEFT JOIN cohort_cpi p
       ON p.region IS NOT DISTINCT FROM c.region AND p.campaign_name = c.campaign_name AND p.week_tag = 'previous'
LEFT JOIN country_cpi k ON k.region IS NOT DISTINCT FROM c.region AND k.week_tag = 'current'
WHERE c.week_tag = 'current'
