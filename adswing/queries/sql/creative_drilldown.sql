-- The largest flagged segments by creative group, format and placement.
-- uses: top_details
SELECT * EXCLUDE (detail_type) FROM top_details WHERE detail_type = 'creative'
