-- The segments that get an estimate of their reach, without the estimate.
-- uses: exact_bundle_reach
SELECT region, os, app_id FROM exact_bundle_reach
