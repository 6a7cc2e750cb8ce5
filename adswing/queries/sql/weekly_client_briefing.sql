-- The numbered lines of each country's briefing, without their text.
-- over: weeks
-- uses: flagged_segments, country_actions, graded_evidence_lines, segment_report
WITH blocks(segment, section_no, step, section, subject, grade) AS (
    SELECT [region, os, app_id], 4, position, 'evidence', dim_name, grade FROM graded_evidence_lines
    UNION ALL
    SELECT [region, os, app_id], section_no, line_no, section, subject, NULL FROM segment_report
    WHERE section_no NOT IN (1, 4)
), lines AS (
    SELECT region, position, section_no, step, section, os, app_id, subject, grade
    FROM flagged_segments JOIN blocks ON segment IS NOT DISTINCT FROM [region, os, app_id]
    UNION ALL
    SELECT DISTINCT region, 0, 1, 1, 'country', NULL, NULL, NULL, NULL FROM flagged_segments
    UNION ALL
    SELECT region, 0, 2, priority, 'action', NULL, NULL, target, NULL FROM country_actions
)
SELECT (SELECT curr_end + 2 FROM periods) AS run_date, region,
       row_number() OVER (PARTITION BY region ORDER BY position, section_no, step)::INT AS line_no, section, os, app_id,
       subject.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;').replace('"', '&quot;')
           .replace('''', '&#x27;') AS subject,
       grade
FROM lines
