WITH kept AS (
  SELECT place, unit_id, posted_at,
    CASE WHEN regexp_full_match(trim(people, E' \t\n\r'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
      THEN TRY_CAST(trunc(TRY_CAST(trim(people, E' \t\n\r') AS DOUBLE)) AS INTEGER) END AS people
  FROM damage_reports
  WHERE damage_type IN ('People dead', 'People injured and dead', 'Both people and infrastructure')
    AND place NOT LIKE '%Nan%' AND posted_at IS NOT NULL
), begun AS (
  SELECT *, coalesce(posted_at - lag(posted_at) OVER w > INTERVAL 6 HOUR, true) AS begins
  FROM kept WINDOW w AS (PARTITION BY place ORDER BY posted_at)
), numbered AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY place ORDER BY posted_at) AS incident FROM begun
)
SELECT place, min(posted_at) AS started, max(posted_at) AS ended, count(DISTINCT unit_id) AS reports, max(people) AS people
FROM numbered GROUP BY place, incident
