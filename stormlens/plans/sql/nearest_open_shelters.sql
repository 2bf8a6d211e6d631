WITH damaged AS (
  SELECT DISTINCT place, latitude, longitude, CAST(posted_at AS DATE) AS day
  FROM damage_reports
  WHERE damage_type NOT LIKE '%Nan%' AND place NOT LIKE '%Nan%'
    AND damage_type NOT IN ('Not damagerelated', 'Not specified maybe people or infrastructure')
    AND latitude IS NOT NULL AND longitude IS NOT NULL AND posted_at IS NOT NULL
), open AS (
  SELECT DISTINCT place AS shelter, latitude AS lat, longitude AS lon, CAST(posted_at AS DATE) AS day
  FROM advice_reports
  WHERE advice_type = 'A shelter is open or available' AND place NOT LIKE '%Nan%'
    AND latitude IS NOT NULL AND longitude IS NOT NULL AND posted_at IS NOT NULL
), far AS (
  SELECT d.*, o.shelter, o.lat, o.lon, CASE WHEN shelter IS NOT NULL THEN
    2 * 6371 * asin(sqrt(least(1, sin(radians(o.lat - d.latitude) / 2) ** 2
      + cos(radians(d.latitude)) * cos(radians(o.lat)) * sin(radians(o.lon - d.longitude) / 2) ** 2))) END AS km
  FROM damaged d LEFT JOIN open o USING (day)
)
SELECT place, latitude, longitude, day, shelter, lat AS shelter_latitude, lon AS shelter_longitude, km AS distance_km
FROM far
QUALIFY row_number() OVER (PARTITION BY place, latitude, longitude, day ORDER BY round(km, 9), shelter, lat, lon) = 1
