-- Spend and new users per segment, with the periods side by side.
-- uses: segment_period_totals
SELECT region, os, app_id,
       coalesce(max(spend) FILTER (period_tag = 'previous'), 0) AS prev_spend,
       coalesce(max(spend) FILTER (period_tag = 'current'), 0) AS curr_spend,
       coalesce(max(dnu) FILTER (period_tag = 'previous'), 0) AS prev_dnu,
       coalesce(max(dnu) FILTER (period_tag = 'current'), 0) AS curr_dnu
FROM segment_period_totals
GROUP BY ALL
