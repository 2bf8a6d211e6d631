-- One legend entry per colour: commonest non-NULL name and point count.
WITH names AS (
    SELECT color, event, count(*) AS n FROM stored_sub_events WHERE event IS NOT NULL GROUP BY color, event
), best AS (
    SELECT color, event FROM (
        SELECT color, event, row_number() OVER (PARTITION BY color ORDER BY n DESC, event ASC) AS rn FROM names
    ) WHERE rn = 1
), pts AS (
    SELECT color, count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS points
    FROM stored_sub_events GROUP BY color
)
SELECT p.color, b.event, p.points FROM pts p LEFT JOIN best b ON p.color = b.color
