-- Every raw label per table, its frequency, exactness and cleaned-up match.
WITH r AS (
    SELECT 'advice' AS source, advice_type AS label FROM advice_reports
    UNION ALL
    SELECT 'damage', damage_type FROM damage_reports
), c AS (
    SELECT source, label, count(*) AS rows FROM r GROUP BY source, label
), k AS (
    SELECT 'advice' AS source, unnest(['A hurricane sighting has been reported', 'A hurricane warning has been issued or has been lifted', 'A shelter is open or available', 'Other']) AS known_label
    UNION ALL
    SELECT 'damage', unnest(['People dead', 'People injured and dead', 'Both people and infrastructure', 'People injured', 'People missing', 'Infrastructure building bridge road etc damage', 'Not damagerelated', 'Not specified maybe people or infrastructure'])
)
SELECT c.source, c.label, c.rows,
       coalesce(list_contains(list(k.known_label), c.label), false) AS exact,
       max(k.known_label) FILTER (WHERE lower(k.known_label) = lower(regexp_replace(c.label, '^\s+|\s+$', '', 'g'))) AS matched
FROM c JOIN k ON c.source = k.source
GROUP BY c.source, c.label, c.rows
