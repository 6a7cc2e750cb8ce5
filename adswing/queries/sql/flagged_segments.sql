-- The segments that moved, rounded and in report order.
-- uses: publish_precision, trigger_labels
SELECT p.region || '|' || p.os || '|' || p.app_id AS segment_key, p.region, p.os, p.app_id,
       prev_spend, curr_spend, prev_dnu, curr_dnu, prev_cpi, curr_cpi, cpi_chg_pct, dnu_chg_pct,
       trigger_metric, direction,
       CASE WHEN abs(cpi_chg_pct) < 10 THEN 'volume' WHEN cpi_chg_pct > 0 THEN 'up' ELSE 'down' END AS mode,
       row_number() OVER (ORDER BY curr_spend DESC, abs(cpi_chg_pct) DESC, p.region, p.os, p.app_id)::INT AS position
FROM publish_precision p
JOIN trigger_labels t
  ON p.region IS NOT DISTINCT FROM t.region AND p.os = t.os AND p.app_id IS NOT DISTINCT FROM t.app_id
