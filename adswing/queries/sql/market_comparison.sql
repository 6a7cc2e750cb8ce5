-- Each flag's cost changes against its non-gaming market.
-- uses: flagged_segments, exact_segment_members
WITH prices AS (
    SELECT region, os, p_date >= curr_start AS is_current,
           coalesce(sum(spend), 0)::DOUBLE / nullif(sum(installs), 0) AS cpi,
           coalesce(sum(spend), 0)::DOUBLE / nullif(sum(impressions), 0) * 1000 AS cpm
    FROM market_daily
    JOIN periods ON p_date BETWEEN prev_start AND curr_end
    WHERE is_gaming = false
    GROUP BY ALL
), market AS (
    SELECT region, os, (c.cpi / nullif(p.cpi, 0) - 1) * 100 AS market_cpi_chg_pct,
           (c.cpm / nullif(p.cpm, 0) - 1) * 100 AS market_cpm_chg_pct
    FROM prices c
    JOIN prices p USING (region, os)
    WHERE c.is_current AND NOT p.is_current
), client AS (
    SELECT region, os, app_id,
           sum(prev_spend)::DOUBLE / nullif(sum(prev_impressions), 0) * 1000 AS prev_cpm,
           sum(curr_spend)::DOUBLE / nullif(sum(curr_impressions), 0) * 1000 AS curr_cpm
    FROM exact_segment_members
    WHERE detail_type = 'campaign'
    GROUP BY ALL
)
SELECT f.region, f.os, f.app_id, cpi_chg_pct AS client_cpi_chg_pct, market_cpi_chg_pct,
       cpi_chg_pct - market_cpi_chg_pct AS cpi_gap_pp,
       (curr_cpm / nullif(prev_cpm, 0) - 1) * 100 AS client_cpm_chg_pct, market_cpm_chg_pct,
       client_cpm_chg_pct - market_cpm_chg_pct AS cpm_gap_pp
FROM flagged_segments f
LEFT JOIN client USING (region, os, app_id)
LEFT JOIN market USING (region, os)
