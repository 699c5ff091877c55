-- Explosive and flash detonations with their counter round and their thrower's side.
-- uses: select_events
SELECT match_key, seq, tick, event_name, user_name, x, y, z, total_rounds_played + 1 AS round_num,
    (SELECT CASE min(team_name) WHEN 'CT' THEN 'ct' WHEN 'TERRORIST' THEN 't' END
     FROM player_state p
     WHERE p.match_key = e.match_key AND p.tick = e.tick AND p.name = e.user_name) AS side
FROM select_events e
WHERE event_name IN ('hegrenade_detonate', 'flashbang_detonate')
