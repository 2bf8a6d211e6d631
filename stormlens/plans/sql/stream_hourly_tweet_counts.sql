-- Rows and distinct tweets per UTC hour of posting.
SELECT date_trunc('hour', timezone('UTC', posted_at)) AS hour, count(*) AS rows, count(DISTINCT tweet_id) AS tweets
FROM geo_tweets
GROUP BY 1
