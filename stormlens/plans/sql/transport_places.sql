-- Distinct known points whose tweet mentions airport, subway or taxi.
SELECT DISTINCT place, latitude, longitude
FROM advice_reports
WHERE (place IS NOT NULL AND strpos(place, 'Nan') = 0)
  AND (strpos(tweet, 'airport') > 0 OR strpos(tweet, 'subway') > 0 OR strpos(tweet, 'taxi') > 0)
