-- The typed advice table, unchanged.
SELECT unit_id, tweet_id, advice_type, advice_type_confidence, tweet, place, latitude, longitude, posted_at, judged_at
FROM advice_reports
