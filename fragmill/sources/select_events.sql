-- Shots, hits and detonations with the state at their tick.
SELECT match_key, seq, tick, event_name, user_name, attacker_name, weapon, dmg_health, x, y, z,
    (SELECT min(total_rounds_played) FROM world_state w
     WHERE w.match_key = e.match_key AND w.tick = e.tick AND e.event_name <> 'player_hurt'
    ) AS total_rounds_played,
    (SELECT min(team_name) FROM player_state p
     WHERE p.match_key = e.match_key AND p.tick = e.tick AND p.name = e.user_name
        AND e.event_name = 'player_hurt'
    ) AS user_team_name,
    (SELECT min(team_name) FROM player_state p
     WHERE p.match_key = e.match_key AND p.tick = e.tick AND p.name = e.attacker_name
        AND e.event_name = 'player_hurt'
    ) AS attacker_team_name,
    (SELECT min(last_place_name) FROM player_state p
     WHERE p.match_key = e.match_key AND p.tick = e.tick AND p.name = e.user_name
        AND e.event_name IN ('hegrenade_detonate', 'flashbang_detonate')
    ) AS user_last_place_name
FROM event_log e
WHERE event_name IN ('weapon_fire', 'player_hurt', 'hegrenade_detonate', 'flashbang_detonate')
