-- Every shot with its round, the shooter's state and the damage dealt.
-- uses: select_events, opponent_damage
SELECT e.match_key, e.seq, e.total_rounds_played + 1 AS round_num, e.tick, e.user_name,
    p.accuracy_penalty, p.flash_duration, p.is_airborne AS inair, e.weapon,
    coalesce(d.damage_dealt, 0) AS damage_dealt
FROM select_events e
LEFT JOIN player_state p
    ON p.match_key = e.match_key AND p.tick = e.tick AND p.name = e.user_name
LEFT JOIN opponent_damage d
    ON d.match_key = e.match_key AND d.tick = e.tick AND d.attacker_name = e.user_name
WHERE e.event_name = 'weapon_fire'
