-- Each round's first kill and how soon after freeze end it came.
-- uses: first_kills
SELECT match_key, round_num, attacker_team_clan_name, attacker_side, attacker_name, attacker_place,
    attacker_x, attacker_y, attacker_z, weapon, victim_name, victim_place,
    victim_x, victim_y, victim_z, tick, freeze_end, ticks_after_freeze
FROM first_kills
