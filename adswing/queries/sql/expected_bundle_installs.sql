-- The publisher apps that get a prediction, without the prediction.
-- uses: campaign_member_totals
SELECT campaign_name, dim_name AS bundle, curr_impressions, curr_installs
FROM campaign_member_totals
WHERE detail_type = 'bundle' AND curr_impressions > 0
