-- Rounds in which one player killed three or more different opponents.
-- uses: enemy_kills
SELECT match_key, round_num, attacker_name, count(*) AS n_kills,
    count(*) FILTER (headshot) AS n_headshots, min(tick) AS first_tick, max(tick) AS last_tick
FROM (
    FROM enemy_kills
    WHERE round_num IS NOT NULL AND attacker_name IS NOT NULL AND victim_name IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY match_key, round_num, attacker_name, victim_name ORDER BY tick, seq) = 1
)
GROUP BY match_key, round_num, attacker_name
HAVING count(*) >= 3
