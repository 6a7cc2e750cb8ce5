-- The campaign days on which the three delivery tables disagree.
WITH core AS (
    SELECT campaign.title AS campaign_name, date_utc,
           coalesce(sum(gross_spend_usd), 0) AS spend, coalesce(sum(installs), 0)::BIGINT AS installs
    FROM delivery_core
    GROUP BY ALL
), creative AS (
    SELECT campaign.title AS campaign_name, date_utc,
           coalesce(sum(gross_spend_usd), 0) AS spend, coalesce(sum(installs), 0)::BIGINT AS installs
    FROM delivery_creative
    GROUP BY ALL
), publisher AS (
    SELECT campaign.title AS campaign_name, date_utc,
           coalesce(sum(gross_spend_usd), 0) AS spend, coalesce(sum(installs), 0)::BIGINT AS installs
    FROM delivery_publisher
    GROUP BY ALL
)
SELECT campaign_name, date_utc,
       a.spend::DOUBLE AS core_spend, b.spend::DOUBLE AS creative_spend, c.spend::DOUBLE AS publisher_spend,
       a.installs AS core_installs, b.installs AS creative_installs, c.installs AS publisher_installs,
       CASE WHEN a.installs + b.installs + c.installs IS NULL THEN 'missing'
            WHEN greatest(abs(a.spend - b.spend), abs(a.spend - c.spend), abs(b.spend - c.spend)) > 0.01 THEN 'spend'
            WHEN a.installs <> b.installs OR b.installs <> c.installs THEN 'installs' END AS problem
FROM core a
FULL JOIN creative b USING (campaign_name, date_utc)
FULL JOIN publisher c USING (campaign_name, date_utc)
WHERE campaign_name IS NOT NULL AND date_utc IS NOT NULL AND problem IS NOT NULL
