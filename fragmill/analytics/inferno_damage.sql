-- Every fire with the burns attributed to it.
WITH burns AS (
    SELECT i.match_key, i.seq, dmg_health, attacker_side, victim_side
    FROM damages d JOIN infernos i ON i.match_key = d.match_key AND thrower_name = attacker_name
    WHERE weapon = 'inferno' AND tick BETWEEN start_tick AND end_tick
    QUALIFY row_number() OVER (
        PARTITION BY d.match_key, d.seq ORDER BY start_tick DESC, i.seq DESC) = 1
)
SELECT match_key, seq, round_num, thrower_name, count(burns.seq) AS n_hits,
    coalesce(sum(dmg_health) FILTER (attacker_side <> victim_side), 0)::BIGINT AS enemy_damage,
    coalesce(sum(dmg_health) FILTER (attacker_side = victim_side), 0)::BIGINT AS own_damage
FROM infernos LEFT JOIN burns USING (match_key, seq)
GROUP BY ALL
