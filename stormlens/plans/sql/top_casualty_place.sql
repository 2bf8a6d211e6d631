-- Distinct coordinates of the known place with the largest fatal sum.
WITH parsed AS (SELECT *, CASE WHEN regexp_full_match(regexp_replace(people, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trunc(CAST(regexp_replace(people, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END AS n FROM damage_reports)
, sums AS (
    SELECT place, CAST(sum(n) AS BIGINT) AS value
    FROM parsed
    WHERE damage_type IN ('People dead', 'People injured and dead', 'Both people and infrastructure') AND (place IS NOT NULL AND strpos(place, 'Nan') = 0)
    GROUP BY place
)
, winner AS (
    SELECT place FROM sums WHERE value IS NOT NULL ORDER BY value DESC, place ASC LIMIT 1
)
SELECT DISTINCT latitude, longitude, place, 50 AS width, 50 AS height
FROM damage_reports
WHERE place IN (SELECT place FROM winner)
