-- The outcome of one backfill run.
-- over: backfill
-- uses: data_coverage, summary_counts, run_counts
SELECT curr_end + 2 AS run_date, curr_start, curr_end,
       CASE WHEN flags IS NULL THEN 'refused' ELSE 'published' END AS status, counts.*
FROM periods
LEFT JOIN (SELECT *, (SELECT detail_rows FROM run_counts) AS detail_rows
           FROM summary_counts
           WHERE (SELECT bool_and(covered) FROM data_coverage)) counts ON true
