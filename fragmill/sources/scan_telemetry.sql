-- Snapshots with the default player properties.
-- uses: equip_value_cast
SELECT match_key, seq, round_num, tick, side, x, y, z, name, team_clan_name,
    e.current_equip_value, e.equip_overflow
FROM ticks JOIN equip_value_cast e USING (match_key, seq)
