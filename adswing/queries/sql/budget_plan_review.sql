-- The moves planned a week earlier, at the costs of the week that followed.
-- over: earlier weeks
-- uses: weekly_budget_plan, campaign_bridge
WITH facts AS (
    SELECT campaign.title AS campaign_name, coalesce(campaign.payout_event, campaign.kpi_actions, '') AS event,
           date_utc > curr_end AS is_later, gross_spend_usd AS spend, installs
    FROM delivery_core JOIN periods ON date_utc BETWEEN curr_start AND curr_end + 7
), events AS (
    SELECT *, CASE WHEN later > 0 AND installs > 0 THEN later::DOUBLE / installs END AS cpi
    FROM (SELECT region, os, app_id, IF(event IN ('', 'NULL'), 'n/a', event) AS event_name,
                 coalesce(sum(spend) FILTER (NOT is_later), 0) AS earlier,
                 coalesce(sum(spend) FILTER (is_later), 0) AS later, sum(installs) FILTER (is_later) AS installs
          FROM facts JOIN campaign_bridge USING (campaign_name) GROUP BY ALL)
)
SELECT m.region, m.os, m.app_id, position, from_event, to_event, amount, extra_installs AS planned_installs,
       (g.later - g.earlier)::DOUBLE AS from_spend_chg, (t.later - t.earlier)::DOUBLE AS to_spend_chg,
       g.cpi AS next_from_cpi, t.cpi AS next_to_cpi,
       CASE WHEN g.later > 0 AND t.later > 0 THEN coalesce(amount / t.cpi, 0) - coalesce(amount / g.cpi, 0) END
           AS repriced_installs,
       CASE WHEN repriced_installs > 0 THEN 'held' WHEN repriced_installs <= 0 THEN 'failed'
            ELSE 'unknown' END AS verdict
FROM weekly_budget_plan m
JOIN events g ON (g.region, g.os, g.app_id, g.event_name) = (m.region, m.os, m.app_id, from_event)
JOIN events t ON (t.region, t.os, t.app_id, t.event_name) = (m.region, m.os, m.app_id, to_event)
