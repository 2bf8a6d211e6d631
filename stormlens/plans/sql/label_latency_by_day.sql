-- Labelling delay per table and UTC day of posting.
WITH r AS (
    SELECT 'advice' AS source, posted_at, judged_at FROM advice_reports WHERE posted_at IS NOT NULL
    UNION ALL
    SELECT 'damage', posted_at, judged_at FROM damage_reports WHERE posted_at IS NOT NULL
), d AS (
    SELECT source, CAST(timezone('UTC', posted_at) AS DATE) AS day,
           (epoch_us(judged_at) - epoch_us(posted_at)) / 3600000000.0 AS delay
    FROM r
)
SELECT source, day, count(*) AS rows, count(*) FILTER (WHERE delay > 168) AS late_rows,
       CAST(max(delay) AS DOUBLE) AS max_delay_hours
FROM d
GROUP BY source, day
