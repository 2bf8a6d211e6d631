WITH judged AS (
  SELECT unit_id, damage_type, judged_at, CAST(judged_at AS DATE) AS day,
    CASE WHEN regexp_full_match(trim(people, E' \t\n\r'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
      THEN TRY_CAST(trunc(TRY_CAST(trim(people, E' \t\n\r') AS DOUBLE)) AS INTEGER) END AS people
  FROM damage_reports
), standing AS (
  SELECT d.day, j.unit_id, j.damage_type, j.people
  FROM (SELECT DISTINCT day FROM judged) d JOIN judged j ON j.day <= d.day
  QUALIFY row_number() OVER (
    PARTITION BY d.day, j.unit_id ORDER BY j.judged_at DESC, j.people DESC NULLS LAST, j.damage_type NULLS LAST
  ) = 1
)
SELECT day, count(*) AS units,
  CAST(sum(people) FILTER (damage_type IN ('People dead', 'People injured and dead', 'Both people and infrastructure')) AS BIGINT) AS dead,
  CAST(sum(people) FILTER (damage_type IN ('People injured', 'People injured and dead')) AS BIGINT) AS injured,
  CAST(sum(people) FILTER (damage_type = 'People missing') AS BIGINT) AS missing
FROM standing GROUP BY day
