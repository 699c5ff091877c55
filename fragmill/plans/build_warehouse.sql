-- The rows that each accepted recording has in each of the twelve tables.
-- uses: matches, shots
WITH stored AS (
    SELECT match_key, 'matches' AS table_name FROM matches
    UNION ALL SELECT match_key, unnest(['rounds', 'game_state']) FROM rounds
    UNION ALL SELECT match_key, unnest(['kills', 'game_state']) FROM kills
    UNION ALL SELECT match_key, 'damages' FROM damages
    UNION ALL SELECT match_key, 'bomb_events' FROM bomb_events
    UNION ALL SELECT match_key, 'smokes' FROM smokes
    UNION ALL SELECT match_key, 'infernos' FROM infernos
    UNION ALL SELECT match_key, 'entry_kills' FROM kills GROUP BY match_key, round_num
    UNION ALL SELECT match_key, 'shots' FROM shots
    UNION ALL SELECT match_key, 'he_grenades' FROM event_log WHERE event_name = 'hegrenade_detonate'
    UNION ALL SELECT match_key, 'flashbangs' FROM event_log WHERE event_name = 'flashbang_detonate'
), wanted AS (
    SELECT match_key, unnest([
        'matches', 'rounds', 'damages', 'kills', 'game_state', 'bomb_events',
        'entry_kills', 'shots', 'he_grenades', 'flashbangs', 'infernos', 'smokes'
    ]) AS table_name
    FROM matches
)
SELECT match_key, table_name, count(stored.match_key) AS n_rows
FROM wanted LEFT JOIN stored USING (match_key, table_name)
GROUP BY ALL
