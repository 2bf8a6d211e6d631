-- The typed damage table: raw count text kept, count parsed.
SELECT unit_id, tweet_id, damage_type, damage_type_confidence, people AS people_raw,
       CASE WHEN regexp_full_match(regexp_replace(people, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trunc(CAST(regexp_replace(people, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END AS people,
       asset, place, latitude, longitude, state, tweet, posted_at, judged_at
FROM damage_reports
