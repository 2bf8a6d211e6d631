-- Distinct coordinates of the known place with most rows of the label.
WITH counts AS (
    SELECT place, count(*) AS n
    FROM advice_reports
    WHERE advice_type = 'A shelter is open or available' AND (place IS NOT NULL AND strpos(place, 'Nan') = 0)
    GROUP BY place
), winner AS (
    SELECT place FROM counts ORDER BY n DESC, place ASC LIMIT 1
)
SELECT DISTINCT latitude, longitude, place
FROM advice_reports
WHERE place IN (SELECT place FROM winner)
