-- The campaigns whose name holds a cohort token.
WITH names(campaign_name, from_bi) AS (
    SELECT campaign_name, true FROM android_campaign_daily
    UNION SELECT campaign_name, true FROM ios_campaign_daily
    UNION SELECT campaign.title, false FROM delivery_core
)
SELECT campaign_name,
       CASE WHEN contains(lower(campaign_name), 'cohort_test') THEN 'test' ELSE 'reuse' END AS cohort_group,
       max(from_bi) AS in_bi, NOT min(from_bi) AS in_delivery
FROM names
WHERE contains(lower(campaign_name), 'cohort_test') OR contains(lower(campaign_name), 'cohortreuse')
GROUP BY ALL
