-- The conformed region feed rows of both periods, tagged.
-- uses: conform_feed
SELECT f.*, CASE WHEN p_date >= curr_start THEN 'current' ELSE 'previous' END AS period_tag
FROM conform_feed f
JOIN periods ON p_date BETWEEN prev_start AND curr_end
