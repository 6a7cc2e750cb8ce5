-- The ten cohort creatives with the most spend in Monday's snapshot.
-- uses: latest_creative_snapshot
WITH creatives AS (
    SELECT creative_id, snapshot_date, partial_day, coalesce(sum(spend), 0) AS spent,
           CASE WHEN count(*) = count(*) FILTER (isfinite(bi_dnu)) THEN sum(bi_dnu) END AS users,
           min(COLUMNS('^(creative_group|screenshot_url|reviewed_theme|duration_s|aspect_ratio|placement)$')) AS "\0"
    FROM latest_creative_snapshot
    WHERE as_of = (SELECT curr_end + 2 FROM periods) AND creative_id IS NOT NULL
      AND (contains(lower(campaign_name), 'cohort_test') OR contains(lower(campaign_name), 'cohortreuse'))
    GROUP BY ALL
)
SELECT creative_id, row_number() OVER (ORDER BY spent DESC, creative_id)::INT AS position, creative_group,
       spent::DOUBLE AS spend, CASE WHEN users > 0 THEN spend / users END AS cpi, screenshot_url,
       coalesce(reviewed_theme, nullif(creative_group, '')) AS theme,
       CASE WHEN reviewed_theme IS NOT NULL THEN 'reviewed'
            WHEN theme IS NOT NULL THEN 'name_inferred' END AS theme_source,
       duration_s, aspect_ratio, placement, snapshot_date, partial_day
FROM creatives
QUALIFY position <= 10
