-- Most frequent known damage label per known state, ties kept, one pair excluded.
WITH counts AS (
    SELECT state, damage_type AS category, count(*) AS count
    FROM damage_reports
    WHERE (state IS NOT NULL AND strpos(state, 'Nan') = 0) AND (damage_type IS NOT NULL AND strpos(damage_type, 'Nan') = 0)
      AND damage_type NOT IN ('Not specified maybe people or infrastructure', 'Not damagerelated')
    GROUP BY state, damage_type
), ranked AS (
    SELECT *, max(count) OVER (PARTITION BY state) AS best FROM counts
), top AS (
    SELECT state, count, category FROM ranked
    WHERE count = best
      AND NOT (state = 'California' AND category = 'Infrastructure building bridge road etc damage')
)
SELECT state, count, category FROM top
