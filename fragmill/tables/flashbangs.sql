-- Every flash detonation with its round, thrower and position.
-- uses: detonations
SELECT match_key, seq, round_num, tick, user_name AS thrower_name,
    x AS detonation_x, y AS detonation_y, z AS detonation_z
FROM detonations
WHERE event_name = 'flashbang_detonate'
