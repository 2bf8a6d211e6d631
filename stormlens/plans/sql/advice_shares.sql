-- Rows per raw advice label and their share of all rows.
SELECT advice_type AS category, count(*) AS count,
       count(*) / sum(count(*)) OVER () AS share
FROM advice_reports GROUP BY advice_type
