WITH once AS (
  SELECT DISTINCT tweet_id, CAST(posted_at AS DATE) AS day, text FROM geo_tweets WHERE text IS NOT NULL
), words AS (
  SELECT tweet_id, day, list_filter(list_transform(regexp_extract_all(text, '\p{L}+'), lambda w: lower(w)), lambda w: w NOT IN (
    'a', 'an', 'and', 'are', 'at', 'be', 'by', 'for', 'from', 'in', 'is', 'it', 'my', 'no', 'not', 'of', 'on', 'or',
    'our', 'so', 'the', 'this', 'to', 'was', 'we', 'with', 'you')) AS w
  FROM once
), said AS (
  SELECT day, unnest(list_distinct(w || list_transform(range(1, len(w)), lambda i: w[i] || ' ' || w[i + 1]))) AS phrase FROM words
), shares AS (
  SELECT day, phrase, count(*) AS tweets, count(*) / any_value(total) AS share
  FROM said JOIN (SELECT day, count(*) AS total FROM once GROUP BY day) USING (day) GROUP BY day, phrase
), rises AS (
  SELECT s.day, s.phrase, s.tweets, round(s.share - coalesce(b.share, 0), 9) AS rise
  FROM shares s LEFT JOIN shares b ON b.phrase = s.phrase AND b.day = s.day - 1
)
SELECT *, rank() OVER (PARTITION BY day ORDER BY rise DESC) AS rank FROM rises WHERE rise > 0 QUALIFY rank <= 10
