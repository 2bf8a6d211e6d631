WITH reports AS (
  SELECT *, trim(place, E' \t\n\r') AS name, lower(trim(place, E' \t\n\r')) AS key FROM (
    SELECT 'damage' AS kind, unit_id, place, latitude, longitude, state FROM damage_reports
    UNION ALL SELECT 'advice', unit_id, place, latitude, longitude, NULL FROM advice_reports
  ) WHERE place NOT LIKE '%Nan%' AND trim(place, E' \t\n\r') != ''
), names AS (
  SELECT key, name FROM reports GROUP BY key, name
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY count(DISTINCT (kind, unit_id)) DESC, name) = 1
), points AS (
  SELECT key, latitude, longitude FROM reports WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  GROUP BY key, latitude, longitude
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY count(DISTINCT (kind, unit_id)) DESC, latitude, longitude) = 1
), states AS (
  SELECT key, state FROM reports WHERE state NOT LIKE '%Nan%' GROUP BY key, state
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY count(DISTINCT unit_id) DESC, state) = 1
), totals AS (
  SELECT key, list_sort(list(DISTINCT place)) AS spellings, count(DISTINCT (kind, unit_id)) AS reports FROM reports GROUP BY key
)
SELECT name AS place, spellings, latitude, longitude, state, reports
FROM totals JOIN names USING (key) LEFT JOIN points USING (key) LEFT JOIN states USING (key)
