-- The previous mix priced at current costs.
-- uses: member_comparison
SELECT region, os, app_id, detail_type, count(*) AS members,
       count(*) FILTER (least(prev_installs, curr_installs) > 0) AS continuing,
       sum(prev_spend::DECIMAL(18, 6))::DOUBLE / nullif(sum(prev_installs), 0) AS prev_cpi,
       sum(CASE WHEN least(prev_installs, curr_installs) > 0 THEN prev_installs * m.curr_cpi ELSE prev_spend END)
           / nullif(sum(prev_installs), 0) AS constant_mix_cpi,
       sum(curr_spend::DECIMAL(18, 6))::DOUBLE / nullif(sum(curr_installs), 0) AS curr_cpi
FROM member_comparison m
GROUP BY ALL
