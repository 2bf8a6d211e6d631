-- Sighting places as GeoJSON points, longitude first.
WITH p AS (
SELECT place, latitude, longitude
FROM (
    SELECT place, latitude, longitude,
           row_number() OVER (PARTITION BY place ORDER BY latitude ASC NULLS LAST, longitude ASC NULLS LAST) AS rn
    FROM advice_reports
    WHERE advice_type = 'A hurricane sighting has been reported' AND (place IS NOT NULL AND strpos(place, 'Nan') = 0)
)
WHERE rn = 1
)
SELECT place,
       CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL
            THEN {'type': 'Point', 'coordinates': [longitude, latitude]} END AS geometry
FROM p
