-- Labeller agreement per raw label of both report tables.
WITH r AS (
    SELECT 'advice' AS source, advice_type AS label, advice_type_confidence AS confidence FROM advice_reports
    UNION ALL
    SELECT 'damage', damage_type, damage_type_confidence FROM damage_reports
)
SELECT source, label, count(*) AS rows, count(confidence) AS judged_rows,
       avg(confidence) AS mean_confidence, min(confidence) AS min_confidence,
       count(*) FILTER (WHERE confidence < 0.5) AS low_rows
FROM r
GROUP BY source, label
