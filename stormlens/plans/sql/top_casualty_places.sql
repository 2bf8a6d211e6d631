-- Ten known places with the largest fatal sums, ties kept.
WITH parsed AS (SELECT *, CASE WHEN regexp_full_match(regexp_replace(people, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trunc(CAST(regexp_replace(people, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END AS n FROM damage_reports)
, sums AS (
    SELECT place, CAST(sum(n) AS BIGINT) AS value
    FROM parsed
    WHERE damage_type IN ('People dead', 'People injured and dead', 'Both people and infrastructure') AND (place IS NOT NULL AND strpos(place, 'Nan') = 0)
    GROUP BY place
)
, ranked AS (
    SELECT place, value, CAST(rank() OVER (ORDER BY value DESC) AS INTEGER) AS rank
    FROM sums WHERE value IS NOT NULL
)
SELECT place, value, rank FROM ranked WHERE rank <= 10
