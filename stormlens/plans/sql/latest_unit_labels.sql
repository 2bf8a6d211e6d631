-- The latest judgment(s) of each unit, exact repeats collapsed.
SELECT DISTINCT unit_id, tweet_id, damage_type, damage_type_confidence, people, asset, place,
       latitude, longitude, state, tweet, posted_at, judged_at
FROM (
    SELECT *, max(judged_at) OVER (PARTITION BY unit_id) AS latest FROM damage_reports
)
WHERE judged_at = latest
