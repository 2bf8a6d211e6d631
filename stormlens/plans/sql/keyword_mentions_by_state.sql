-- Distinct units per asset keyword and known state, zeros included.
WITH s AS (
    SELECT unit_id, asset, state FROM damage_reports
    WHERE damage_type IN ('Infrastructure building bridge road etc damage', 'Not damagerelated', 'Both people and infrastructure') AND (asset IS NOT NULL AND strpos(asset, 'Nan') = 0) AND (state IS NOT NULL AND strpos(state, 'Nan') = 0)
)
SELECT state, 'Subway' AS category, count(DISTINCT unit_id) FILTER (WHERE strpos(asset, 'Subway') > 0) AS count FROM s GROUP BY state
UNION ALL SELECT state, 'Station', count(DISTINCT unit_id) FILTER (WHERE strpos(asset, 'Station') > 0) FROM s GROUP BY state
UNION ALL SELECT state, 'Hospital', count(DISTINCT unit_id) FILTER (WHERE strpos(asset, 'Hospital') > 0) FROM s GROUP BY state
UNION ALL SELECT state, 'Building', count(DISTINCT unit_id) FILTER (WHERE strpos(asset, 'Building') > 0) FROM s GROUP BY state
