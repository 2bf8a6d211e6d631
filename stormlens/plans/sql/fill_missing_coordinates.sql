-- Damage coordinates, taking the source tweet's point where the report has none.
WITH g AS (
    SELECT tweet_id, min(latitude) AS lat, min(longitude) AS lon
    FROM geo_tweets
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    GROUP BY tweet_id
)
SELECT d.unit_id, d.tweet_id,
       CASE WHEN d.latitude IS NOT NULL AND d.longitude IS NOT NULL THEN d.latitude ELSE g.lat END AS latitude,
       CASE WHEN d.latitude IS NOT NULL AND d.longitude IS NOT NULL THEN d.longitude ELSE g.lon END AS longitude,
       CASE WHEN d.latitude IS NOT NULL AND d.longitude IS NOT NULL THEN 'report'
            WHEN g.lat IS NOT NULL THEN 'tweet' END AS source
FROM damage_reports d LEFT JOIN g ON d.tweet_id = g.tweet_id
