-- The segments large enough to judge.
-- uses: segment_comparison
SELECT * EXCLUDE (eligible) FROM segment_comparison WHERE eligible
