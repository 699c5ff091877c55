-- Each player's carries of the bomb.
SELECT name, count(*) AS n_carries, count(*) FILTER (ending = 'plant') AS n_planted,
    count(*) FILTER (ending = 'drop') AS n_dropped, sum(end_tick - tick)::BIGINT AS carried_ticks
FROM (
    SELECT *, lead(event_name) OVER in_round AS ending, lead(name) OVER in_round AS end_name,
        lead(tick) OVER in_round AS end_tick
    FROM bomb_events
    WHERE round_num IS NOT NULL
    WINDOW in_round AS (PARTITION BY match_key, round_num ORDER BY tick, seq)
)
WHERE event_name = 'pickup' AND ending IN ('drop', 'plant') AND end_name = name
GROUP BY name
