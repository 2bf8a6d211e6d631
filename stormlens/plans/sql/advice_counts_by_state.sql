-- Advice rows per (state, raw label); a place's state is the one damage reports give it most often.
WITH votes AS (
    SELECT place, state, count(*) AS n
    FROM damage_reports
    WHERE place IS NOT NULL AND strpos(place, 'Nan') = 0 AND state IS NOT NULL AND strpos(state, 'Nan') = 0
    GROUP BY place, state
), states AS (
    SELECT place, state FROM (
        SELECT place, state, row_number() OVER (PARTITION BY place ORDER BY n DESC, state ASC) AS rn FROM votes
    ) WHERE rn = 1
)
SELECT s.state, a.advice_type AS category, count(*) AS count
FROM advice_reports a JOIN states s ON a.place = s.place
WHERE a.place IS NOT NULL AND strpos(a.place, 'Nan') = 0
GROUP BY s.state, a.advice_type
