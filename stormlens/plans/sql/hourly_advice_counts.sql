-- Advice rows per raw label per UTC hour of posting.
SELECT advice_type AS category, date_trunc('hour', timezone('UTC', posted_at)) AS hour, count(*) AS count
FROM advice_reports
WHERE posted_at IS NOT NULL
GROUP BY 1, 2
