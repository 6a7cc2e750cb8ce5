-- The drill-down of the hundred largest flagged segments.
-- uses: all_details, top_segments
SELECT * FROM all_details SEMI JOIN top_segments USING (region, os, app_id)
