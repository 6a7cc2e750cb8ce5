-- Each campaign's member totals, once per flagged segment that it ran in.
-- uses: campaign_member_totals, campaign_bridge
SELECT t.*, region, os, app_id FROM campaign_member_totals t JOIN campaign_bridge USING (campaign_name)
