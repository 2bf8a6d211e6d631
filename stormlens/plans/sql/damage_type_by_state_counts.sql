-- Rows per raw (state, damage label) pair.
SELECT state, damage_type, count(*) AS count FROM damage_reports GROUP BY state, damage_type
