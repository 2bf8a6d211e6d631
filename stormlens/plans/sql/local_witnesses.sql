WITH located AS (
  SELECT latitude, longitude, CAST(posted_at AS DATE) AS day, count(DISTINCT unit_id) AS reports
  FROM damage_reports
  WHERE damage_type NOT LIKE '%Nan%'
    AND damage_type NOT IN ('Not damagerelated', 'Not specified maybe people or infrastructure')
    AND latitude IS NOT NULL AND longitude IS NOT NULL AND posted_at IS NOT NULL
  GROUP BY ALL
), seen AS (
  SELECT DISTINCT latitude AS lat, longitude AS lon, CAST(posted_at AS DATE) AS day, user_handle
  FROM geo_tweets
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL
)
SELECT latitude, longitude, l.day, any_value(reports) AS reports, count(DISTINCT user_handle) AS users
FROM located l LEFT JOIN seen s ON s.day = l.day
  AND 2 * 6371 * asin(sqrt(least(1, sin(radians(s.lat - l.latitude) / 2) ** 2
    + cos(radians(l.latitude)) * cos(radians(s.lat)) * sin(radians(s.lon - l.longitude) / 2) ** 2))) <= 10
GROUP BY latitude, longitude, l.day
