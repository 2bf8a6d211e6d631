WITH once AS (
  SELECT DISTINCT tweet_id, user_handle, posted_at, latitude, longitude
  FROM geo_tweets WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), steps AS (
  SELECT *, lag(latitude) OVER w AS lat, lag(longitude) OVER w AS lon
  FROM once WINDOW w AS (PARTITION BY user_handle ORDER BY posted_at, tweet_id)
)
SELECT CAST(posted_at AS DATE) AS day, CAST(floor(lat) AS INT) AS from_lat, CAST(floor(lon) AS INT) AS from_lon,
  CAST(floor(latitude) AS INT) AS to_lat, CAST(floor(longitude) AS INT) AS to_lon,
  count(*) AS moves, count(DISTINCT user_handle) AS users
FROM steps
WHERE lat IS NOT NULL AND 2 * 6371 * asin(sqrt(least(1, sin(radians(latitude - lat) / 2) ** 2
  + cos(radians(lat)) * cos(radians(latitude)) * sin(radians(longitude - lon) / 2) ** 2))) >= 50
GROUP BY ALL
