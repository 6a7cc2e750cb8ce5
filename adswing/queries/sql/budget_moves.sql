-- The moves made one after the other, each from the allowances that the earlier ones left.
-- uses: plannable_events
WITH RECURSIVE steps AS (
    SELECT region, os, app_id, 0 AS position, NULL::VARCHAR AS from_event, NULL::VARCHAR AS to_event,
           NULL::DECIMAL(30, 3) AS amount, NULL::DOUBLE AS from_cpi, NULL::DOUBLE AS to_cpi,
           list({'name': event_name, 'cpi': cpi, 'to_cut': to_cut, 'rest': allowance::DECIMAL(30, 3)}
                ORDER BY cpi NULLS LAST, event_name) AS events
    FROM plannable_events
    GROUP BY region, os, app_id
    UNION ALL
    SELECT region, os, app_id, position + 1, giver.name, taker.name, moved, giver.cpi, taker.cpi,
           [{'name': e.name, 'cpi': e.cpi, 'to_cut': e.to_cut,
             'rest': (e.rest - IF(e.name IN (giver.name, taker.name), moved, 0))::DECIMAL(30, 3)} FOR e IN events]
    FROM (SELECT *, least(giver.rest, taker.rest) AS moved
          FROM (SELECT *, [e FOR e IN events IF e.rest > 0][-1] AS giver,
                       [e FOR e IN events IF e.rest > 0 AND NOT e.to_cut][1] AS taker
                FROM steps))
    WHERE taker.cpi < coalesce(giver.cpi, 'inf')
)
SELECT * EXCLUDE (events) FROM steps WHERE position > 0
