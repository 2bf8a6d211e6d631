WITH labels AS (
  SELECT unnest(['People dead', 'People injured and dead', 'Both people and infrastructure', 'People injured',
    'People missing', 'Infrastructure building bridge road etc damage', 'Not damagerelated',
    'Not specified maybe people or infrastructure']) AS label
), typed AS (
  SELECT d.* EXCLUDE (damage_type, people, asset, place, state), label AS damage_type,
    CASE WHEN regexp_full_match(trim(people, E' \t\n\r'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
      THEN TRY_CAST(trunc(TRY_CAST(trim(people, E' \t\n\r') AS DOUBLE)) AS INTEGER) END AS people,
    CASE WHEN asset NOT LIKE '%Nan%' THEN nullif(trim(asset, E' \t\n\r'), '') END AS asset,
    CASE WHEN place NOT LIKE '%Nan%' THEN nullif(trim(place, E' \t\n\r'), '') END AS place,
    CASE WHEN state NOT LIKE '%Nan%' THEN nullif(trim(state, E' \t\n\r'), '') END AS state,
    CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN {'lat': latitude, 'lon': longitude} END AS point
  FROM damage_reports d LEFT JOIN labels ON lower(label) = lower(trim(damage_type, E' \t\n\r'))
), units AS (
  SELECT unit_id,
    first(tweet_id ORDER BY judged_at DESC, tweet_id) FILTER (tweet_id IS NOT NULL) AS tweet_id,
    first(damage_type ORDER BY judged_at DESC, damage_type) FILTER (damage_type IS NOT NULL) AS damage_type,
    first(people ORDER BY judged_at DESC, people) FILTER (people IS NOT NULL) AS people,
    first(asset ORDER BY judged_at DESC, asset) FILTER (asset IS NOT NULL) AS asset,
    first(place ORDER BY judged_at DESC, place) FILTER (place IS NOT NULL) AS place,
    first(point ORDER BY judged_at DESC, latitude, longitude) FILTER (point IS NOT NULL) AS point,
    first(state ORDER BY judged_at DESC, state) FILTER (state IS NOT NULL) AS state,
    first(tweet ORDER BY judged_at DESC, tweet) FILTER (tweet IS NOT NULL) AS tweet,
    first(posted_at ORDER BY judged_at DESC, posted_at) FILTER (posted_at IS NOT NULL) AS posted_at,
    max(judged_at) AS judged_at
  FROM typed GROUP BY unit_id
), seen AS (
  SELECT DISTINCT tweet_id, latitude AS lat, longitude AS lon FROM geo_tweets WHERE latitude IS NOT NULL AND longitude IS NOT NULL
)
SELECT unit_id, u.tweet_id, damage_type, people, asset, place, coalesce(point.lat, lat) AS latitude, coalesce(point.lon, lon) AS longitude,
  state, tweet, posted_at, judged_at
FROM units u LEFT JOIN seen s ON s.tweet_id = u.tweet_id
