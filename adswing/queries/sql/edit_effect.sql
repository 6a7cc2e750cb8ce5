-- Each edited campaign's week before and week after the edit.
WITH edits AS (
    SELECT DISTINCT edit_id, campaign_name, make_timestamp(epoch_us(edited_at))::DATE AS edit_date
    FROM edit_history
    WHERE edited_at IS NOT NULL AND campaign_name IS NOT NULL
), sums AS (
    SELECT edit_id, campaign_name, edit_date,
           count(DISTINCT date_utc) FILTER (date_utc < edit_date) AS before_days,
           count(DISTINCT date_utc) FILTER (date_utc > edit_date) AS after_days,
           coalesce(sum(gross_spend_usd) FILTER (date_utc < edit_date), 0)::DOUBLE AS before_spend,
           coalesce(sum(gross_spend_usd) FILTER (date_utc > edit_date), 0)::DOUBLE AS after_spend,
           coalesce(sum(installs) FILTER (date_utc < edit_date), 0)::BIGINT AS before_installs,
           coalesce(sum(installs) FILTER (date_utc > edit_date), 0)::BIGINT AS after_installs
    FROM edits
    LEFT JOIN delivery_core ON campaign.title = campaign_name AND date_utc BETWEEN edit_date - 7 AND edit_date + 7
    GROUP BY ALL
)
SELECT *, before_spend / nullif(before_installs, 0) AS before_cpi, after_spend / nullif(after_installs, 0) AS after_cpi,
       (after_cpi / nullif(before_cpi, 0) - 1) * 100 AS cpi_chg_pct
FROM sums
