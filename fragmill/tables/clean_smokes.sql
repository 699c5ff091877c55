-- The published columns of smokes.
SELECT match_key, seq, round_num, entity_id, start_tick, end_tick, thrower_name, thrower_side,
    thrower_team_clan_name, thrower_place, thrower_x, thrower_y, thrower_z, x, y, z
FROM smokes
