-- The size of a run.
-- uses: all_details, flagged_segments
SELECT (SELECT count(*) FROM flagged_segments) AS flags, (SELECT count(*) FROM all_details) AS detail_rows
