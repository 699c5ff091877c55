-- Kills, headshots and distinct killers by map and weapon, with totals.
-- uses: enemy_kills
SELECT ['map_weapon', 'map', 'weapon', 'all'][grouping(map_name, weapon) + 1] AS grain,
    map_name, weapon, count(*) AS n_kills, count(*) FILTER (headshot) AS n_headshots,
    count(DISTINCT attacker_name) AS n_killers
FROM enemy_kills LEFT JOIN headers USING (match_key)
GROUP BY CUBE (map_name, weapon)
HAVING count(*) > 0
