-- Damage to opponents per tick and attacker.
-- uses: select_events
SELECT match_key, tick, attacker_name, coalesce(sum(dmg_health), 0)::BIGINT AS damage_dealt,
    coalesce(sum(dmg_health) FILTER (weapon = 'hegrenade'), 0)::BIGINT AS he_damage
FROM select_events
WHERE attacker_team_name <> user_team_name
GROUP BY ALL
