-- Rows whose count is present but gives no int, with the reason.
WITH c AS (
    SELECT unit_id, tweet_id, people, regexp_replace(people, '^\s+|\s+$', '', 'g') AS t,
           CASE WHEN regexp_full_match(regexp_replace(people, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(regexp_replace(people, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS d
    FROM damage_reports
)
SELECT unit_id, tweet_id, people,
       CASE WHEN d IS NULL THEN 'not a number' ELSE 'out of range' END AS reason
FROM c
WHERE people IS NOT NULL AND t <> '' AND people <> 'Nan'
  AND (d IS NULL OR TRY_CAST(trunc(d) AS INTEGER) IS NULL)
