-- The leading campaigns regrouped by event.
-- uses: all_details
WITH events AS (
    SELECT region, os, app_id,
           CASE WHEN coalesce(dim_sub, '') IN ('', 'NULL') THEN 'n/a' ELSE dim_sub END AS event_name, min(rank) AS rank,
           sum(prev_spend::DECIMAL(18, 2)) AS prev_exact, sum(curr_spend::DECIMAL(18, 2)) AS curr_exact,
           sum(COLUMNS('^.*_(installs|impressions)$'))::BIGINT AS "\0"
    FROM all_details
    WHERE detail_type = 'campaign'
    GROUP BY ALL
)
SELECT region, os, app_id, event_name, rank, prev_exact::DOUBLE AS prev_spend, curr_exact::DOUBLE AS curr_spend,
       prev_installs, curr_installs, prev_impressions, curr_impressions,
       coalesce(prev_spend / nullif(sum(prev_exact) OVER segment, 0)::DOUBLE * 100, 0) AS prev_share,
       coalesce(curr_spend / nullif(sum(curr_exact) OVER segment, 0)::DOUBLE * 100, 0) AS curr_share,
       curr_share - prev_share AS share_chg_pp,
       coalesce(prev_spend / nullif(prev_installs, 0), 0) AS prev_cpi,
       coalesce(curr_spend / nullif(curr_installs, 0), 0) AS curr_cpi,
       (curr_cpi / nullif(prev_cpi, 0) - 1) * 100 AS cpi_chg_pct,
       coalesce(prev_spend / nullif(prev_impressions, 0) * 1000, 0) AS prev_cpm,
       coalesce(curr_spend / nullif(curr_impressions, 0) * 1000, 0) AS curr_cpm,
       (curr_cpm / nullif(prev_cpm, 0) - 1) * 100 AS cpm_chg_pct,
       coalesce(prev_installs / nullif(prev_impressions, 0) * 1000, 0) AS prev_ipm,
       coalesce(curr_installs / nullif(curr_impressions, 0) * 1000, 0) AS curr_ipm,
       (curr_ipm / nullif(prev_ipm, 0) - 1) * 100 AS ipm_chg_pct
FROM events
WINDOW segment AS (PARTITION BY region, os, app_id)
