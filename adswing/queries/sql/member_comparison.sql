-- Every material member's rank, shares, rates and changes.
-- uses: exact_segment_members
WITH ranked AS (
    SELECT * REPLACE (prev_spend::DOUBLE AS prev_spend, curr_spend::DOUBLE AS curr_spend),
           row_number() OVER (kind ORDER BY greatest(prev_spend, curr_spend) DESC, dim_name, dim_sub, dim_extra)
               AS place,
           prev_spend::DOUBLE / nullif(sum(prev_spend) OVER kind, 0)::DOUBLE AS prev_part,
           curr_spend::DOUBLE / nullif(sum(curr_spend) OVER kind, 0)::DOUBLE AS curr_part
    FROM exact_segment_members
    WHERE greatest(prev_spend, curr_spend) >= 30
    WINDOW kind AS (PARTITION BY region, os, app_id, detail_type)
)
SELECT region, os, app_id, detail_type, dim_name, dim_sub, dim_extra, place::INT AS rank, prev_spend, curr_spend,
       prev_installs, curr_installs, prev_impressions, curr_impressions, prev_clicks, curr_clicks,
       100 * prev_part AS prev_share, 100 * curr_part AS curr_share, 100 * (curr_part - prev_part) AS share_chg_pp,
       prev_spend / nullif(prev_installs, 0) AS prev_cpi,
       curr_spend / nullif(curr_installs, 0) AS curr_cpi,
       (curr_cpi / nullif(prev_cpi, 0) - 1) * 100 AS cpi_chg_pct,
       prev_spend / nullif(prev_impressions, 0) * 1000 AS prev_cpm,
       curr_spend / nullif(curr_impressions, 0) * 1000 AS curr_cpm,
       (curr_cpm / nullif(prev_cpm, 0) - 1) * 100 AS cpm_chg_pct,
       prev_installs / nullif(prev_impressions, 0) * 1000 AS prev_ipm,
       curr_installs / nullif(curr_impressions, 0) * 1000 AS curr_ipm,
       (curr_ipm / nullif(prev_ipm, 0) - 1) * 100 AS ipm_chg_pct
FROM ranked
