-- The week's moves, with the installs that each should add.
-- over: weeks
-- uses: budget_moves
SELECT (SELECT curr_end + 2 FROM periods) AS run_date, * REPLACE (amount::DOUBLE AS amount),
       amount::DOUBLE / to_cpi - coalesce(amount::DOUBLE / from_cpi, 0) AS extra_installs
FROM budget_moves
