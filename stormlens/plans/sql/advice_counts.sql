-- Rows per raw advice label.
SELECT advice_type AS category, count(*) AS count FROM advice_reports GROUP BY advice_type
