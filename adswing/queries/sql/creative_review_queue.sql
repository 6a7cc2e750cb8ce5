-- The cohort creatives of Monday's snapshot that no snapshot so far has a review for.
-- uses: latest_creative_snapshot
SELECT creative_id, row_number() OVER (ORDER BY coalesce(sum(s.spend), 0) DESC, creative_id)::INT AS position,
       min(creative_group) AS creative_group, coalesce(sum(s.spend), 0)::DOUBLE AS spend,
       min(screenshot_url) AS screenshot_url, snapshot_date
FROM latest_creative_snapshot s
WHERE as_of = (SELECT curr_end + 2 FROM periods) AND creative_id IS NOT NULL
  AND (contains(lower(campaign_name), 'cohort_test') OR contains(lower(campaign_name), 'cohortreuse'))
  AND NOT EXISTS (SELECT 1 FROM creative_snapshot r
                  WHERE r.creative_id = s.creative_id AND r.snapshot_date <= s.as_of AND r.reviewed_theme IS NOT NULL)
GROUP BY creative_id, snapshot_date
