-- Each unmatched name against every name of the other side. Distances here count bytes, so every character beyond
-- ASCII is first replaced by a capital letter of its own.
-- uses: campaign_match_audit
WITH names AS (
    SELECT *, lower(trim(campaign_name, ' ')) AS spelling FROM campaign_match_audit WHERE spelling <> ''
), pairs AS (
    SELECT u.campaign_name, c.campaign_name AS candidate, u.status, u.bi_spend + u.delivery_spend AS unmatched_spend,
           c.delivery_spend, u.spelling AS one, c.spelling AS other,
           array_to_string(list_distinct(regexp_extract_all(one || other || 'é', '[^\x00-\x7F]')), '') AS wide
    FROM names u
    JOIN names c ON c.status <> u.status AND abs(length(u.spelling) - length(c.spelling)) <= 2
    WHERE u.status IN ('bi_only', 'delivery_only')
)
SELECT campaign_name, candidate, status,
       levenshtein(translate(one, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
                   translate(other, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'))::INT AS distance,
       (row_number() OVER (PARTITION BY campaign_name ORDER BY distance, delivery_spend DESC, candidate))::INT AS rank,
       unmatched_spend
FROM pairs
WHERE distance <= 2
