-- The twelve leading members of each kind, with the spend of all material members.
-- uses: member_comparison
SELECT region, os, app_id, detail_type, dim_name, dim_sub, dim_extra, rank, prev_spend, curr_spend,
       (sum(prev_spend::DECIMAL(18, 6)) OVER kind)::DOUBLE AS prev_total,
       (sum(curr_spend::DECIMAL(18, 6)) OVER kind)::DOUBLE AS curr_total
FROM member_comparison
WINDOW kind AS (PARTITION BY region, os, app_id, detail_type)
QUALIFY rank <= 12
