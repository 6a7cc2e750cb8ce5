-- Each country's own figures in both periods.
-- uses: union_region_feeds
SELECT region,
       coalesce(sum(spend) FILTER (period_tag = 'previous'), 0)::DOUBLE AS prev_spend,
       coalesce(sum(spend) FILTER (period_tag = 'current'), 0)::DOUBLE AS curr_spend,
       coalesce(sum(dnu) FILTER (period_tag = 'previous'), 0)::DOUBLE AS prev_dnu,
       coalesce(sum(dnu) FILTER (period_tag = 'current'), 0)::DOUBLE AS curr_dnu,
       (curr_dnu / nullif(prev_dnu, 0) - 1) * 100 AS dnu_chg_pct,
       prev_spend / nullif(prev_dnu, 0) AS prev_cpi, curr_spend / nullif(curr_dnu, 0) AS curr_cpi,
       (curr_cpi / nullif(prev_cpi, 0) - 1) * 100 AS cpi_chg_pct
FROM union_region_feeds
GROUP BY region
