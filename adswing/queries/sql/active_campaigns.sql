-- The days on which a named campaign spent.
-- uses: union_campaign_feeds
SELECT * EXCLUDE (active) FROM union_campaign_feeds WHERE active
