-- The numbered lines of each flag's report block, without their text.
-- uses: flagged_segments, evidence_lines, all_details
WITH sections AS (
    SELECT region, os, app_id, unnest(range(1, 9))::INT AS section_no,
           unnest(['header', 'headline', 'reasons', 'evidence', 'campaign', 'media', 'creative', 'bundle']) AS section
    FROM flagged_segments
), lines AS (
    SELECT [region, os, app_id] AS segment, 'evidence' AS section, position AS line_no, dim_name FROM evidence_lines
    UNION ALL
    SELECT [region, os, app_id], detail_type, rank, dim_name FROM all_details WHERE rank <= 10
)
SELECT s.*, coalesce(l.line_no, 1) AS line_no, dim_name AS subject, section_no > 4 AND l.line_no IS NULL AS no_data
FROM sections s
LEFT JOIN lines l ON l.section = s.section AND l.segment IS NOT DISTINCT FROM [region, os, app_id]
