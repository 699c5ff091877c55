-- Hits and ticks from the first hit to the kill, by weapon.
-- uses: enemy_kills
SELECT weapon, count(*) AS n_kills, avg(n_hits) AS mean_hits, avg(delay) AS mean_ticks,
    count(*) FILTER (delay = 0) AS n_instant
FROM (
    SELECT weapon, count(*) AS n_hits, max(k.tick - d.tick) AS delay
    FROM enemy_kills k
    JOIN damages d USING (match_key, round_num, attacker_name, victim_name, weapon)
    WHERE k.tick - d.tick BETWEEN 0 AND 320
    GROUP BY match_key, k.seq, weapon
)
GROUP BY weapon
