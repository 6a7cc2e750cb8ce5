-- The score of each member and event.
-- uses: scored_members
SELECT region, os, app_id, detail_type, dim_name, dim_sub, dim_extra, rank, mode, score FROM scored_members
