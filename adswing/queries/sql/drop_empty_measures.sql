-- The conformed region feed rows that report something.
-- uses: conform_feed
SELECT * FROM conform_feed WHERE coalesce(spend, dnu) IS NOT NULL
