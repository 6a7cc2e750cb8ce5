-- Each segment's cost per new user in both periods.
-- uses: segment_pivot
SELECT *, prev_spend / nullif(prev_dnu, 0) AS prev_cpi, curr_spend / nullif(curr_dnu, 0) AS curr_cpi
FROM segment_pivot
