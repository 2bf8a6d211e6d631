-- Per report table: rows, rows naming a tweet, rows whose tweet was collected, and whose tweet is located.
WITH collected AS (
    SELECT tweet_id, max(CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN 1 ELSE 0 END) AS located
    FROM geo_tweets
    WHERE tweet_id IS NOT NULL
    GROUP BY tweet_id
), reports AS (
    SELECT 'advice' AS source, tweet_id FROM advice_reports
    UNION ALL
    SELECT 'damage', tweet_id FROM damage_reports
)
SELECT r.source, count(*) AS rows, count(r.tweet_id) AS with_tweet_id,
       count(c.tweet_id) AS matched, CAST(coalesce(sum(c.located), 0) AS BIGINT) AS located
FROM reports r LEFT JOIN collected c ON r.tweet_id = c.tweet_id
GROUP BY r.source
