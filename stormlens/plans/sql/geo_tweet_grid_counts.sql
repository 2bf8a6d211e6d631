-- Rows, distinct tweets and distinct users per one-degree cell.
SELECT CAST(floor(latitude) AS INTEGER) AS cell_lat, CAST(floor(longitude) AS INTEGER) AS cell_lon,
       count(*) AS rows, count(DISTINCT tweet_id) AS tweets, count(DISTINCT user_handle) AS users
FROM geo_tweets
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY 1, 2
