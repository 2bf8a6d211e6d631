-- One map point per known place with the label: the place's row with the
-- smallest (latitude, longitude), NULLs last.
SELECT place, latitude, longitude
FROM (
    SELECT place, latitude, longitude,
           row_number() OVER (PARTITION BY place ORDER BY latitude ASC NULLS LAST, longitude ASC NULLS LAST) AS rn
    FROM advice_reports
    WHERE advice_type = 'A shelter is open or available' AND (place IS NOT NULL AND strpos(place, 'Nan') = 0)
)
WHERE rn = 1
