-- Both periods' sums per flagged segment and member.
-- uses: exact_segment_members
SELECT * REPLACE (prev_spend::DOUBLE AS prev_spend, curr_spend::DOUBLE AS curr_spend) FROM exact_segment_members
