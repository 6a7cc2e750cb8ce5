-- The figures that each client summary quotes, without the sentence.
-- uses: primary_cause, best_driver, market_comparison, recommended_actions
SELECT region, os, app_id, dnu_factor, cpi_cause,
       e.dim_name AS event_name, e.curr_share AS event_share, e.cpi_chg_pct AS event_cpi_chg_pct,
       m.dim_name AS media_name, m.curr_share AS media_share, m.cpi_chg_pct AS media_cpi_chg_pct,
       m.cpm_chg_pct AS media_cpm_chg_pct, market_cpi_chg_pct, cpi_gap_pp, actions
FROM primary_cause
LEFT JOIN (SELECT * FROM best_driver WHERE detail_type = 'event') e USING (region, os, app_id)
LEFT JOIN (SELECT * FROM best_driver WHERE detail_type = 'media') m USING (region, os, app_id)
JOIN (SELECT [region, os, app_id] AS segment, string_agg(action, ',' ORDER BY priority) AS actions
      FROM recommended_actions
      GROUP BY ALL) ON segment IS NOT DISTINCT FROM [region, os, app_id]
JOIN (SELECT [region, os, app_id] AS segment, market_cpi_chg_pct, cpi_gap_pp FROM market_comparison) USING (segment)
