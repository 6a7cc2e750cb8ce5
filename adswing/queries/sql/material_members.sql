-- The members that reach the spend floor.
-- uses: member_pivot
SELECT * FROM member_pivot WHERE greatest(prev_spend, curr_spend) >= 30
