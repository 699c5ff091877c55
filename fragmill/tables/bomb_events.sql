-- Bomb events with all their columns.
SELECT match_key, seq, round_num, tick, event_name, name, steamid, x, y, z FROM bomb_events
