-- NULL, exact 'Nan' and 'Nan'-inside counts per text column of both report tables.
WITH a AS (
SELECT 'damage_reports' AS source, 'damage_type' AS "column", count(*) AS rows,
       count(*) FILTER (WHERE damage_type IS NULL) AS null_rows,
       count(*) FILTER (WHERE damage_type = 'Nan') AS nan_rows,
       count(*) FILTER (WHERE damage_type <> 'Nan' AND strpos(damage_type, 'Nan') > 0) AS nan_inside_rows
FROM damage_reports
UNION ALL
SELECT 'damage_reports' AS source, 'people' AS "column", count(*) AS rows,
       count(*) FILTER (WHERE people IS NULL) AS null_rows,
       count(*) FILTER (WHERE people = 'Nan') AS nan_rows,
       count(*) FILTER (WHERE people <> 'Nan' AND strpos(people, 'Nan') > 0) AS nan_inside_rows
FROM damage_reports
UNION ALL
SELECT 'damage_reports' AS source, 'asset' AS "column", count(*) AS rows,
       count(*) FILTER (WHERE asset IS NULL) AS null_rows,
       count(*) FILTER (WHERE asset = 'Nan') AS nan_rows,
       count(*) FILTER (WHERE asset <> 'Nan' AND strpos(asset, 'Nan') > 0) AS nan_inside_rows
FROM damage_reports
UNION ALL
SELECT 'damage_reports' AS source, 'place' AS "column", count(*) AS rows,
       count(*) FILTER (WHERE place IS NULL) AS null_rows,
       count(*) FILTER (WHERE place = 'Nan') AS nan_rows,
       count(*) FILTER (WHERE place <> 'Nan' AND strpos(place, 'Nan') > 0) AS nan_inside_rows
FROM damage_reports
UNION ALL
SELECT 'damage_reports' AS source, 'state' AS "column", count(*) AS rows,
       count(*) FILTER (WHERE state IS NULL) AS null_rows,
       count(*) FILTER (WHERE state = 'Nan') AS nan_rows,
       count(*) FILTER (WHERE state <> 'Nan' AND strpos(state, 'Nan') > 0) AS nan_inside_rows
FROM damage_reports
UNION ALL
SELECT 'damage_reports' AS source, 'tweet' AS "column", count(*) AS rows,
       count(*) FILTER (WHERE tweet IS NULL) AS null_rows,
       count(*) FILTER (WHERE tweet = 'Nan') AS nan_rows,
       count(*) FILTER (WHERE tweet <> 'Nan' AND strpos(tweet, 'Nan') > 0) AS nan_inside_rows
FROM damage_reports
UNION ALL
SELECT 'advice_reports' AS source, 'advice_type' AS "column", count(*) AS rows,
       count(*) FILTER (WHERE advice_type IS NULL) AS null_rows,
       count(*) FILTER (WHERE advice_type = 'Nan') AS nan_rows,
       count(*) FILTER (WHERE advice_type <> 'Nan' AND strpos(advice_type, 'Nan') > 0) AS nan_inside_rows
FROM advice_reports
UNION ALL
SELECT 'advice_reports' AS source, 'tweet' AS "column", count(*) AS rows,
       count(*) FILTER (WHERE tweet IS NULL) AS null_rows,
       count(*) FILTER (WHERE tweet = 'Nan') AS nan_rows,
       count(*) FILTER (WHERE tweet <> 'Nan' AND strpos(tweet, 'Nan') > 0) AS nan_inside_rows
FROM advice_reports
UNION ALL
SELECT 'advice_reports' AS source, 'place' AS "column", count(*) AS rows,
       count(*) FILTER (WHERE place IS NULL) AS null_rows,
       count(*) FILTER (WHERE place = 'Nan') AS nan_rows,
       count(*) FILTER (WHERE place <> 'Nan' AND strpos(place, 'Nan') > 0) AS nan_inside_rows
FROM advice_reports
)
SELECT source, "column", rows, null_rows, nan_rows, nan_inside_rows,
       rows - null_rows - nan_rows - nan_inside_rows AS known_rows
FROM a
