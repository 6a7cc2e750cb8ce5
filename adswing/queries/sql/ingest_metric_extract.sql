-- The readable lines of the headed extracts, typed.
WITH lines AS (
    SELECT DISTINCT * FROM extract_lines
    WHERE extract_id IN (SELECT extract_id FROM extract_lines
                         WHERE line_no = 1 AND csv_line = 'p_date,region,os,app_id,campaign_name,spend,dnu')
      AND line_no > 1 AND csv_line <> '' AND regexp_full_match(csv_line || ',', '((("[^"]*")+|[^",]*),)+')
), fields AS (
    SELECT *, [nullif(replace(regexp_replace(x, '^"|"$', '', 'g'), '""', '"'), '')
               FOR x IN regexp_extract_all(csv_line || ',', '(("[^"]*")+|[^",]*),', 1)] AS f
    FROM lines
), measures AS (
    SELECT *, [CASE WHEN regexp_full_match(x, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
                         AND isfinite(TRY_CAST(x AS DOUBLE)) THEN TRY_CAST(x AS DOUBLE) END
               FOR x IN [f[6], f[7]]] AS m
    FROM fields
)
SELECT extract_id, line_no, exported_at,
       CASE WHEN TRY_CAST(f[1] AS DATE)::VARCHAR = f[1] AND length(f[1]) = 10 THEN TRY_CAST(f[1] AS DATE) END AS p_date,
       f[2] AS region, f[3] AS os, f[4] AS app_id, f[5] AS campaign_name,
       coalesce(m[1], 0) AS spend, coalesce(m[2], 0) AS dnu, (2 - list_count(m))::INT AS defaulted
FROM measures
