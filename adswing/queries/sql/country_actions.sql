-- Each flagged country's actions, merged by target.
-- uses: recommended_actions, flagged_segments, union_region_feeds, country_totals
WITH spends AS (
    SELECT [region, os, app_id] AS segment, sum(spend) AS spend
    FROM union_region_feeds WHERE period_tag = 'current' GROUP BY ALL
), merged AS (
    SELECT a.region, action, target, count(*) AS segments, first(a.os ORDER BY position) AS first_os,
           first(a.app_id ORDER BY position) AS first_app_id, sum(spend)::DOUBLE AS segment_spend
    FROM recommended_actions a
    JOIN spends ON segment IS NOT DISTINCT FROM [a.region, a.os, a.app_id]
    JOIN flagged_segments f ON segment IS NOT DISTINCT FROM [f.region, f.os, f.app_id]
    GROUP BY a.region, action, target
    QUALIFY action <> 'monitor' OR count(*) OVER (PARTITION BY a.region) = 1
)
SELECT m.region, action, target,
       row_number() OVER (PARTITION BY m.region ORDER BY list_position(
           ['cut_event_budget', 'cut_campaign_budget', 'review_spend_cut', 'reduce_costly_traffic', 'reduce_media',
            'reduce_bundle', 'replace_creative', 'note_market_up', 'hold_budget', 'keep_scaling'], action),
           segment_spend DESC, target)::INT AS priority,
       segments, first_os, first_app_id, segment_spend, segment_spend / nullif(curr_spend, 0) * 100 AS spend_share_pct
FROM merged m
JOIN country_totals c ON m.region IS NOT DISTINCT FROM c.region
