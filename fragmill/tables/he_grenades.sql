-- Every explosive grenade's blast with its damage and whether it popped a smoke.
-- uses: detonations, he_damage, smoke_pops
SELECT e.match_key, e.seq, e.round_num, e.tick, e.user_name AS thrower_name,
    coalesce(d.damage_dealt, 0) AS damage_dealt, s.n_smokes IS NOT NULL AS smoke_popped,
    e.x AS detonation_x, e.y AS detonation_y, e.z AS detonation_z
FROM detonations e
LEFT JOIN he_damage d
    ON d.match_key = e.match_key AND d.tick = e.tick AND d.attacker_name = e.user_name
LEFT JOIN smoke_pops s
    ON s.match_key = e.match_key AND s.tick = e.tick AND s.user_name = e.user_name
WHERE e.event_name = 'hegrenade_detonate'
