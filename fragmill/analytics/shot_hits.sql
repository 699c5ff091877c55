-- Each fire event with whether the shooter hurt an enemy on its tick.
SELECT match_key, seq, tick, user_name, weapon, EXISTS (
    FROM damages d
    WHERE d.match_key = e.match_key AND d.tick = e.tick AND d.attacker_name = e.user_name
        AND d.dmg_health > 0 AND d.attacker_side <> d.victim_side
) AS hit
FROM event_log e
WHERE event_name = 'weapon_fire'
