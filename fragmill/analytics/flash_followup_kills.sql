-- Each player's flashes and the kills that their side made near them within three seconds.
-- uses: detonations
SELECT f.user_name AS thrower_name, count(DISTINCT (f.match_key, f.seq)) AS n_flashes,
    count(DISTINCT (f.match_key, f.seq)) FILTER (k.seq IS NOT NULL) AS n_followed,
    count(DISTINCT (k.match_key, k.seq)) FILTER (k.seq IS NOT NULL) AS n_kills
FROM detonations f
LEFT JOIN kills k ON k.match_key = f.match_key AND k.tick - f.tick BETWEEN 0 AND 192
    AND k.attacker_side = f.side AND k.victim_side = if(f.side = 't', 'ct', 't')
    AND sqrt((victim_x - x) ^ 2 + (victim_y - y) ^ 2 + (victim_z - z) ^ 2) < 1000
WHERE f.event_name = 'flashbang_detonate' AND f.user_name IS NOT NULL AND f.side IS NOT NULL
GROUP BY f.user_name
