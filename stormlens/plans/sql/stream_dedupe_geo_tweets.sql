-- One row per distinct tweet (re-delivered copies are identical).
SELECT DISTINCT tweet_id, posted_at, received_at, user_handle, lang, text, latitude, longitude, place
FROM geo_tweets
