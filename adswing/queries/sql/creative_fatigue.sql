-- Creative groups with a falling install rate that cost more than their campaign.
WITH weeks AS (
    SELECT campaign.title AS campaign_name,
           coalesce(creative.group_title, creative.title, creative.id, '(unknown)') AS creative_name,
           (curr_end - date_utc) // 7 AS age, coalesce(sum(gross_spend_usd), 0) AS spend,
           coalesce(sum(installs), 0) AS won, coalesce(sum(impressions), 0) AS shown
    FROM delivery_creative
    JOIN periods ON date_utc BETWEEN curr_end - 20 AND curr_end
    GROUP BY ALL
), rates AS (
    SELECT *, won / shown * 1000 AS ipm, spend::DOUBLE / nullif(won, 0) AS cpi FROM weeks WHERE shown > 0
), campaigns AS (
    SELECT campaign_name, sum(spend)::DOUBLE / nullif(sum(won), 0) AS campaign_cpi FROM weeks WHERE age = 0 GROUP BY ALL
)
SELECT campaign_name, creative_name, a.ipm AS first_ipm, b.ipm AS middle_ipm, c.ipm AS last_ipm,
       c.spend::DOUBLE AS curr_spend, c.cpi AS curr_cpi, campaign_cpi
FROM rates a
JOIN rates b USING (campaign_name, creative_name)
JOIN rates c USING (campaign_name, creative_name)
JOIN campaigns USING (campaign_name)
WHERE a.age = 2 AND b.age = 1 AND c.age = 0 AND a.ipm > b.ipm AND b.ipm > c.ipm
  AND c.spend >= 30 AND (c.cpi IS NULL OR c.cpi > campaign_cpi)
