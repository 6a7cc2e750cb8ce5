-- Each dated stop with the edit or the campaign's stop that explains it.
-- uses: dated_stops, logged_stops
WITH matched AS (
    SELECT s.*, min(edit_id) FILTER (abs(stop_date - stopped_on) <= 3) AS edit_id
    FROM dated_stops s
    LEFT JOIN logged_stops USING (campaign_name, detail_type, dim_name)
    GROUP BY ALL
)
SELECT m.*, CASE WHEN edit_id IS NOT NULL THEN 'logged'
                 WHEN m.detail_type <> 'campaign' AND abs(m.stop_date - c.stop_date) <= 3 THEN 'with_campaign'
                 ELSE 'unlogged' END AS source
FROM matched m
LEFT JOIN dated_stops c ON c.campaign_name = m.campaign_name AND c.detail_type = 'campaign'
