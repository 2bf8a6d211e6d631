-- Per known place with a warning and a sighting: first of each and hours from warning to sighting.
WITH f AS (
    SELECT place,
           min(posted_at) FILTER (WHERE advice_type = 'A hurricane warning has been issued or has been lifted') AS first_warning,
           min(posted_at) FILTER (WHERE advice_type = 'A hurricane sighting has been reported') AS first_sighting
    FROM advice_reports
    WHERE place IS NOT NULL AND strpos(place, 'Nan') = 0 AND posted_at IS NOT NULL
    GROUP BY place
)
SELECT place, first_warning, first_sighting,
       CAST((epoch_us(first_sighting) - epoch_us(first_warning)) AS DOUBLE) / 3600000000.0 AS lead_hours
FROM f
WHERE first_warning IS NOT NULL AND first_sighting IS NOT NULL
