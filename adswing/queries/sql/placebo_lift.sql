-- The comparisons that end just before the edits.
-- uses: matched_comparisons
SELECT * EXCLUDE (days_early) FROM matched_comparisons WHERE days_early = 8
