-- Aim state on the ticks where anyone fired.
SELECT match_key, tick, name, accuracy_penalty, flash_duration, is_airborne
FROM player_state p
WHERE EXISTS (
    SELECT 1 FROM event_log e
    WHERE e.match_key = p.match_key AND e.tick = p.tick AND e.event_name = 'weapon_fire'
)
