-- What scaling spend did to each flagged segment's cost.
-- uses: flagged_segments
SELECT region, os, app_id, mode, (curr_spend / prev_spend - 1) * 100 AS spend_chg_pct,
       CASE WHEN spend_chg_pct >= 10 THEN after_rise WHEN spend_chg_pct <= -10 THEN after_cut END AS scale_code
FROM flagged_segments
JOIN (VALUES ('up', 'marginal_cost_up', 'costlier_despite_cut'),
             ('down', 'healthy_scaling', 'inefficient_volume_left'),
             ('volume', 'scale_up_signal', 'scale_down_signal')) codes(mode, after_rise, after_cut) USING (mode)
