-- Every segment of the region feeds with its key.
-- uses: conform_feed
SELECT DISTINCT region, os, app_id, region || '|' || os || '|' || app_id AS segment_key FROM conform_feed
