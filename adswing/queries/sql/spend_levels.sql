-- Each campaign's stretches of steady spend.
-- uses: exact_spend_levels
SELECT * REPLACE (spend::DOUBLE AS spend) FROM exact_spend_levels
