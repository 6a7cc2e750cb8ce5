-- Both periods' sums per campaign and member.
-- uses: exact_campaign_members
SELECT * REPLACE (prev_spend::DOUBLE AS prev_spend, curr_spend::DOUBLE AS curr_spend) FROM exact_campaign_members
