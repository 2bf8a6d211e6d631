-- Known places with a warning and no sighting, with their warning rows.
SELECT place, count(*) FILTER (WHERE advice_type = 'A hurricane warning has been issued or has been lifted') AS warnings
FROM advice_reports
WHERE (place IS NOT NULL AND strpos(place, 'Nan') = 0)
GROUP BY place
HAVING count(*) FILTER (WHERE advice_type = 'A hurricane warning has been issued or has been lifted') > 0
   AND count(*) FILTER (WHERE advice_type = 'A hurricane sighting has been reported') = 0
