-- Asset text and coordinates of infrastructure reports naming a building or complex.
SELECT asset AS place, latitude, longitude
FROM damage_reports
WHERE damage_type IN ('Infrastructure building bridge road etc damage', 'Not damagerelated', 'Both people and infrastructure') AND (asset IS NOT NULL AND strpos(asset, 'Nan') = 0)
  AND (strpos(asset, 'Building') > 0 OR strpos(asset, 'Complex') > 0)
