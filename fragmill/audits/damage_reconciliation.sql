-- Where the hits table and the hit events differ in count or damage.
WITH stored AS (
    SELECT {match_key: match_key, tick: tick, attacker_name: attacker_name,
        victim_name: victim_name} AS exchange, count(*) AS hits, sum(dmg_health)::BIGINT AS damage
    FROM damages
    GROUP BY ALL
), logged AS (
    SELECT {match_key: match_key, tick: tick, attacker_name: attacker_name,
        victim_name: user_name} AS exchange, count(*) AS hits, sum(dmg_health)::BIGINT AS damage
    FROM event_log
    WHERE event_name = 'player_hurt'
    GROUP BY ALL
)
SELECT unnest(exchange),
    coalesce(stored.hits, 0) AS table_hits, coalesce(logged.hits, 0) AS log_hits,
    coalesce(stored.damage, 0) AS table_damage, coalesce(logged.damage, 0) AS log_damage
FROM stored FULL JOIN logged USING (exchange)
WHERE table_hits <> log_hits OR table_damage <> log_damage
