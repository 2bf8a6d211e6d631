-- Asset texts of infrastructure reports mentioning losses or worth of damage.
SELECT asset AS damage
FROM damage_reports
WHERE damage_type IN ('Infrastructure building bridge road etc damage', 'Not damagerelated', 'Both people and infrastructure') AND (asset IS NOT NULL AND strpos(asset, 'Nan') = 0)
  AND (strpos(asset, 'Losses') > 0 OR strpos(asset, 'Worth Damage') > 0)
