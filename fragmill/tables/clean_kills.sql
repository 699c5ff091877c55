-- The published columns of kills.
SELECT match_key, seq, round_num, tick,
    attacker_name, attacker_team_clan_name, attacker_place, attacker_health,
    attacker_x, attacker_y, attacker_z,
    victim_name, victim_team_clan_name, victim_place, victim_health, victim_x, victim_y, victim_z,
    assister_name, weapon, headshot
FROM kills
