-- Units judged with at least two distinct damage labels.
SELECT unit_id,
       list_sort(list(DISTINCT damage_type) FILTER (WHERE damage_type IS NOT NULL)) AS labels,
       count(*) AS rows
FROM damage_reports
GROUP BY unit_id
HAVING count(DISTINCT damage_type) >= 2
