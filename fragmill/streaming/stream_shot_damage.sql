-- The shots that hit an enemy once both feeds have arrived.
SELECT e.match_key, e.seq, e.tick, e.user_name, e.weapon, count(*) AS n_hits,
    coalesce(sum(d.dmg_health), 0)::BIGINT AS damage_dealt
FROM event_log e JOIN damages d
    ON d.match_key = e.match_key AND d.tick = e.tick AND d.attacker_name = e.user_name
WHERE e.event_name = 'weapon_fire' AND d.attacker_side <> d.victim_side
GROUP BY ALL
