-- The choices that the filters offer.
-- uses: flagged_segments
SELECT *, row_number() OVER (PARTITION BY facet ORDER BY facet_value)::INT AS position
FROM (SELECT 'os' AS facet, os AS facet_value FROM flagged_segments
      UNION
      SELECT 'app_id', coalesce(app_id, '') FROM flagged_segments)
