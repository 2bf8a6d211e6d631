-- Distinct units per asset keyword and each count's share of their sum.
WITH s AS (
    SELECT unit_id, asset FROM damage_reports
    WHERE damage_type IN ('Infrastructure building bridge road etc damage', 'Not damagerelated', 'Both people and infrastructure') AND (asset IS NOT NULL AND strpos(asset, 'Nan') = 0)
), counts AS (
    SELECT 'Subway' AS category, count(DISTINCT unit_id) FILTER (WHERE strpos(asset, 'Subway') > 0) AS count FROM s
    UNION ALL SELECT 'Station', count(DISTINCT unit_id) FILTER (WHERE strpos(asset, 'Station') > 0) FROM s
    UNION ALL SELECT 'Hospital', count(DISTINCT unit_id) FILTER (WHERE strpos(asset, 'Hospital') > 0) FROM s
    UNION ALL SELECT 'Building', count(DISTINCT unit_id) FILTER (WHERE strpos(asset, 'Building') > 0) FROM s
)
SELECT category, count, count / NULLIF(sum(count) OVER (), 0) AS share FROM counts
