-- The spend that the campaigns of each shrinking segment lost, by cause, and gained.
-- uses: volume_mechanism, union_campaign_feeds, cutting_edits
WITH campaigns AS (
    SELECT region, os, app_id, campaign_name,
           coalesce(sum(spend) FILTER (period_tag = 'previous'), 0) AS earlier,
           coalesce(sum(spend) FILTER (period_tag = 'current'), 0) AS later,
           earlier::DOUBLE / nullif(sum(dnu) FILTER (period_tag = 'previous'), 0)::DOUBLE AS prev_cpi,
           later::DOUBLE / nullif(sum(dnu) FILTER (period_tag = 'current'), 0)::DOUBLE AS curr_cpi
    FROM union_campaign_feeds
    GROUP BY region, os, app_id, campaign_name
), cuts AS (
    SELECT DISTINCT region, os, app_id, target AS campaign_name, true AS is_cut
    FROM cutting_edits JOIN periods ON edit_date BETWEEN prev_start AND curr_end
    WHERE detail_type = 'campaign'
), judged AS (
    SELECT *, greatest(earlier - later, 0) AS lost,
           CASE WHEN is_cut THEN 1 WHEN (curr_cpi / nullif(prev_cpi, 0) - 1) * 100 >= 10 THEN 2 ELSE 3 END AS reason
    FROM campaigns LEFT JOIN cuts USING (region, os, app_id, campaign_name)
)
SELECT region, os, app_id,
       coalesce(sum(lost) FILTER (reason = 1), 0)::DOUBLE AS deliberate_loss,
       coalesce(sum(lost) FILTER (reason = 2), 0)::DOUBLE AS cost_loss,
       coalesce(sum(lost) FILTER (reason = 3), 0)::DOUBLE AS unexplained_loss,
       coalesce(sum(later - earlier) FILTER (later > earlier), 0)::DOUBLE AS gained_spend,
       CASE WHEN unexplained_loss > greatest(deliberate_loss, cost_loss) THEN 'unexplained'
            WHEN cost_loss > deliberate_loss THEN 'cost' WHEN deliberate_loss > 0 THEN 'deliberate' END AS cause
FROM volume_mechanism
LEFT JOIN judged USING (region, os, app_id)
WHERE dnu_chg_pct < 0 AND spend_chg_pct <= -10
GROUP BY region, os, app_id
