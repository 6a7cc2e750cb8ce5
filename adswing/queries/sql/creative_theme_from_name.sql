-- Every creative with its review, without the guessed theme.
SELECT creative_id, min(creative_group) AS creative_group, min(reviewed_theme) AS reviewed_theme,
       CASE WHEN count(s.reviewed_theme) > 0 THEN 'reviewed' WHEN min(s.creative_group) <> '' THEN 'name_inferred' END
           AS theme_source
FROM creative_snapshot s
WHERE creative_id IS NOT NULL
GROUP BY ALL
