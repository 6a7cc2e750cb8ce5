-- Each edited campaign against the five unedited ones nearest in spend, on the edit's day and eight days early.
-- uses: active_campaigns
WITH logged AS (
    SELECT DISTINCT campaign_name, make_timestamp(epoch_us(edited_at))::DATE AS day, region, os FROM edit_history
    WHERE edited_at IS NOT NULL AND campaign_name IS NOT NULL
), edits AS (
    SELECT days_early, campaign_name, day - days_early AS edit_date, region, os
    FROM logged, (VALUES (0), (8)) shifts(days_early)
), windows AS (
    SELECT campaign.title AS campaign_name, edit_date,
           coalesce(sum(gross_spend_usd) FILTER (date_utc < edit_date), 0) AS spend_before,
           coalesce(sum(gross_spend_usd) FILTER (date_utc > edit_date), 0) AS spend_after,
           coalesce(sum(installs) FILTER (date_utc < edit_date), 0) AS installs_before,
           coalesce(sum(installs) FILTER (date_utc > edit_date), 0) AS installs_after,
           spend_before > 0 AND spend_after > 0 AND installs_before > 0 AND installs_after > 0 AS measurable
    FROM delivery_core
    JOIN (SELECT DISTINCT edit_date FROM edits) ON date_utc BETWEEN edit_date - 7 AND edit_date + 7
    GROUP BY campaign.title, edit_date
), candidates AS (
    SELECT * FROM windows w
    JOIN (SELECT DISTINCT campaign_name, region, os FROM active_campaigns) USING (campaign_name)
    JOIN (SELECT DISTINCT days_early, edit_date FROM edits) USING (edit_date)
    WHERE measurable AND NOT EXISTS (
        SELECT 1 FROM logged l WHERE l.campaign_name = w.campaign_name
                                 AND least(abs(day - w.edit_date), abs(day - days_early - w.edit_date)) <= 7)
), chosen AS (
    SELECT days_early, e.campaign_name, edit_date, region, os,
           c.spend_before, c.spend_after, c.installs_before, c.installs_after
    FROM (SELECT * FROM edits JOIN windows USING (campaign_name, edit_date) WHERE measurable) e
    JOIN candidates c USING (days_early, edit_date, region, os)
    QUALIFY row_number() OVER (PARTITION BY days_early, e.campaign_name, edit_date, region, os
                               ORDER BY abs(c.spend_before - e.spend_before), c.campaign_name) <= 5
), pools AS (
    SELECT days_early, campaign_name, edit_date, region, os, count(*) AS chosen,
           sum(spend_after)::DOUBLE / sum(installs_after) / (sum(spend_before)::DOUBLE / sum(installs_before)) AS cpi,
           sum(installs_after) / sum(installs_before) AS installs
    FROM chosen
    GROUP BY ALL
)
SELECT days_early, campaign_name, edit_date, region, os, coalesce(chosen, 0) AS controls,
       spend_after::DOUBLE / nullif(installs_after, 0) / nullif(spend_before::DOUBLE / nullif(installs_before, 0), 0)
           AS cpi_ratio,
       cpi AS control_cpi_ratio, (cpi_ratio / cpi - 1) * 100 AS net_cpi_pct,
       installs_after / nullif(installs_before, 0) AS installs_ratio,
       installs AS control_installs_ratio, (installs_ratio / installs - 1) * 100 AS net_installs_pct
FROM edits
LEFT JOIN windows USING (campaign_name, edit_date)
LEFT JOIN pools USING (days_early, campaign_name, edit_date, region, os)
