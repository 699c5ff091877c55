-- Each match's scoreboard.
-- uses: enemy_kills
SELECT match_key, name, n_rounds,
    (SELECT count(round_num) FROM enemy_kills k
     WHERE k.match_key = p.match_key AND k.attacker_name = p.name) AS n_kills,
    (SELECT count(round_num) FROM kills k
     WHERE k.match_key = p.match_key AND k.victim_name = p.name) AS n_deaths,
    (SELECT count(round_num) FROM enemy_kills k
     WHERE k.match_key = p.match_key AND k.assister_name = p.name) AS n_assists,
    (SELECT count(round_num) FROM enemy_kills k
     WHERE k.match_key = p.match_key AND k.attacker_name = p.name AND headshot) AS n_headshots,
    damage, damage / n_rounds AS damage_per_round
FROM (
    SELECT match_key, name, count(DISTINCT round_num) AS n_rounds,
        (SELECT coalesce(sum(dmg_health), 0)::BIGINT FROM damages d
         WHERE d.match_key = t.match_key AND d.attacker_name = t.name
            AND d.round_num IS NOT NULL AND attacker_side <> victim_side) AS damage
    FROM ticks t
    WHERE name IS NOT NULL AND side IN ('t', 'ct') AND round_num IS NOT NULL
    GROUP BY match_key, name
) p
