-- Per known place: advice counts and fatal casualties over both tables.
WITH parsed AS (SELECT *, CASE WHEN regexp_full_match(regexp_replace(people, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trunc(CAST(regexp_replace(people, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END AS n FROM damage_reports)
, a AS (
    SELECT place,
           count(*) FILTER (WHERE advice_type = 'A hurricane sighting has been reported') AS sightings,
           count(*) FILTER (WHERE advice_type = 'A hurricane warning has been issued or has been lifted') AS warnings,
           count(*) FILTER (WHERE advice_type = 'A shelter is open or available') AS shelters,
           count(*) FILTER (WHERE strpos(tweet, 'airport') > 0 OR strpos(tweet, 'subway') > 0 OR strpos(tweet, 'taxi') > 0) AS transport
    FROM advice_reports WHERE (place IS NOT NULL AND strpos(place, 'Nan') = 0) GROUP BY place
), d AS (
    SELECT place, CAST(sum(n) FILTER (WHERE damage_type IN ('People dead', 'People injured and dead', 'Both people and infrastructure')) AS BIGINT) AS fatal_people
    FROM parsed WHERE (place IS NOT NULL AND strpos(place, 'Nan') = 0) GROUP BY place
)
SELECT coalesce(a.place, d.place) AS place,
       coalesce(a.sightings, 0) AS sightings, coalesce(a.warnings, 0) AS warnings,
       coalesce(a.shelters, 0) AS shelters, coalesce(a.transport, 0) AS transport,
       d.fatal_people
FROM a FULL OUTER JOIN d ON a.place = d.place
