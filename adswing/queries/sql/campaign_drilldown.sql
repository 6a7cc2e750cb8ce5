-- The largest flagged segments by campaign and event.
-- uses: top_details
SELECT * EXCLUDE (detail_type) FROM top_details WHERE detail_type = 'campaign'
