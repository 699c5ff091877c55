-- All the ranges at which each weapon hit an enemy, which the quantiles summarise.
SELECT weapon, list(range ORDER BY range) AS ranges
FROM (
    SELECT weapon, sqrt(
        (attacker_x - victim_x) ^ 2 + (attacker_y - victim_y) ^ 2 + (attacker_z - victim_z) ^ 2
    ) AS range
    FROM damages
    WHERE weapon IS NOT NULL AND attacker_side <> victim_side
)
WHERE isfinite(range)
GROUP BY weapon
