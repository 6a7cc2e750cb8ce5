-- Which way each edit was meant to turn delivery, and its UTC date.
WITH amounts AS (
    SELECT DISTINCT edit_id, make_timestamp(epoch_us(edited_at))::DATE AS edit_date, field, old_value, new_value,
           [CASE WHEN v = 'unlimited' THEN 'inf'::DOUBLE
                 WHEN regexp_full_match(v, '[0-9]+(\.[0-9]+)?') THEN v::DOUBLE END
            FOR v IN [old_value, new_value]] AS amount
    FROM edit_history
)
SELECT edit_id, edit_date,
       CASE WHEN field = 'status' AND old_value = 'active' AND new_value IN ('paused', 'blocked', 'removed') THEN 'down'
            WHEN field = 'status' AND new_value = 'active' AND old_value IN ('paused', 'blocked', 'removed') THEN 'up'
            WHEN field = 'budget' AND amount[2] < amount[1] THEN 'down'
            WHEN field = 'budget' AND amount[2] > amount[1] THEN 'up' END AS intent
FROM amounts
