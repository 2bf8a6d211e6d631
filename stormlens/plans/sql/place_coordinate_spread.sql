-- Rows, distinct coordinates, missing coordinates and spans per known place.
WITH r AS (
    SELECT place, latitude, longitude FROM advice_reports WHERE (place IS NOT NULL AND strpos(place, 'Nan') = 0)
    UNION ALL
    SELECT place, latitude, longitude FROM damage_reports WHERE (place IS NOT NULL AND strpos(place, 'Nan') = 0)
)
SELECT place,
       count(*) AS rows,
       count(DISTINCT {'lat': latitude, 'lon': longitude}) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS coordinates,
       count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS missing,
       max(latitude) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
         - min(latitude) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS lat_span,
       max(longitude) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
         - min(longitude) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS lon_span
FROM r
GROUP BY place
