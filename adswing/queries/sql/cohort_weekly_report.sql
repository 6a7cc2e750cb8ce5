-- The cohort report's countries, campaigns and creatives in one list.
-- over: weeks
-- uses: cohort_by_country, cohort_by_campaign, top_creatives
SELECT 'country' AS section, position, region, NULL::VARCHAR AS name, curr_spend AS spend, curr_cpi AS cpi, cpi_chg_pct,
       (SELECT curr_end FROM periods) AS figure_date, false AS partial_day
FROM cohort_by_country
UNION ALL
SELECT cohort_group, position, region, campaign_name, curr_spend, curr_cpi, cpi_chg_pct,
       (SELECT curr_end FROM periods), false
FROM cohort_by_campaign
UNION ALL
SELECT 'creative', position, NULL, creative_id, spend, cpi, NULL, snapshot_date, partial_day FROM top_creatives
