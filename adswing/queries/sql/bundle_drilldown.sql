-- The largest flagged segments by publisher app.
-- uses: top_details
SELECT * EXCLUDE (detail_type) FROM top_details WHERE detail_type = 'bundle'
