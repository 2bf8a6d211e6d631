-- Dead, injured and missing totals per known state.
WITH parsed AS (SELECT *, CASE WHEN regexp_full_match(regexp_replace(people, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trunc(CAST(regexp_replace(people, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END AS n FROM damage_reports)
SELECT state, CAST(sum(n) FILTER (WHERE damage_type IN ('People dead', 'People injured and dead', 'Both people and infrastructure')) AS BIGINT) AS dead,
       CAST(sum(n) FILTER (WHERE damage_type IN ('People injured', 'People injured and dead')) AS BIGINT) AS injured,
       CAST(sum(n) FILTER (WHERE damage_type IN ('People missing')) AS BIGINT) AS missing
FROM parsed
WHERE (state IS NOT NULL AND strpos(state, 'Nan') = 0)
GROUP BY state
