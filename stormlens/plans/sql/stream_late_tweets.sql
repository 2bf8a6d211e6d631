-- Tweets received more than an hour after posting, repeats kept.
WITH d AS (
    SELECT tweet_id, posted_at, received_at,
           CAST(floor((epoch_us(received_at) - epoch_us(posted_at)) / 1000000) AS BIGINT) AS delay_seconds
    FROM geo_tweets
)
SELECT tweet_id, posted_at, received_at, delay_seconds FROM d WHERE delay_seconds > 3600
