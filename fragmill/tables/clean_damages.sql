-- The published columns of hits.
SELECT match_key, seq, round_num, tick,
    attacker_name, attacker_side, attacker_team_clan_name, attacker_place, attacker_health,
    attacker_x, attacker_y, attacker_z,
    victim_name, victim_side, victim_team_clan_name, victim_place, victim_health,
    victim_x, victim_y, victim_z,
    weapon, hitgroup, dmg_health, dmg_armor
FROM damages
