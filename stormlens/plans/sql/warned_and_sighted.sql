-- Known (place, latitude, longitude) with both a warning and a sighting row.
SELECT DISTINCT a.place, a.latitude, a.longitude
FROM advice_reports a
WHERE a.advice_type = 'A hurricane warning has been issued or has been lifted' AND (a.place IS NOT NULL AND strpos(a.place, 'Nan') = 0)
  AND EXISTS (
      SELECT 1 FROM advice_reports b
      WHERE b.advice_type = 'A hurricane sighting has been reported' AND b.place = a.place
        AND b.latitude = a.latitude AND b.longitude = a.longitude
  )
