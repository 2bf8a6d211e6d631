-- Ten most reported known places per raw advice label, ties kept.
WITH counts AS (
    SELECT advice_type AS category, place, count(*) AS count
    FROM advice_reports
    WHERE (place IS NOT NULL AND strpos(place, 'Nan') = 0) AND advice_type IS NOT NULL
    GROUP BY advice_type, place
), ranked AS (
    SELECT *, CAST(rank() OVER (PARTITION BY category ORDER BY count DESC) AS INTEGER) AS rank FROM counts
)
SELECT category, place, count, rank FROM ranked WHERE rank <= 10
