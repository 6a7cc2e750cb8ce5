-- Cost, efficiency and share by creative format.
-- uses: exact_segment_members
WITH formats AS (
    SELECT region, os, app_id, dim_sub AS creative_format, sum(prev_spend) AS prev_exact, sum(curr_spend) AS curr_exact,
           sum(COLUMNS('^.*_(installs|impressions)$'))::BIGINT AS "\0"
    FROM exact_segment_members
    WHERE detail_type = 'creative'
    GROUP BY ALL
), parts AS (
    SELECT *, prev_exact::DOUBLE AS prev_spend, curr_exact::DOUBLE AS curr_spend,
           prev_spend / nullif(sum(prev_exact) OVER segment, 0)::DOUBLE AS prev_part,
           curr_spend / nullif(sum(curr_exact) OVER segment, 0)::DOUBLE AS curr_part
    FROM formats
    WINDOW segment AS (PARTITION BY region, os, app_id)
)
SELECT region, os, app_id, creative_format, prev_spend, curr_spend,
       100 * prev_part AS prev_share, 100 * curr_part AS curr_share, 100 * (curr_part - prev_part) AS share_chg_pp,
       prev_spend / nullif(prev_installs, 0) AS prev_cpi, curr_spend / nullif(curr_installs, 0) AS curr_cpi,
       (curr_cpi / nullif(prev_cpi, 0) - 1) * 100 AS cpi_chg_pct,
       prev_installs / nullif(prev_impressions, 0) * 1000 AS prev_ipm,
       curr_installs / nullif(curr_impressions, 0) * 1000 AS curr_ipm,
       (curr_ipm / nullif(prev_ipm, 0) - 1) * 100 AS ipm_chg_pct
FROM parts
