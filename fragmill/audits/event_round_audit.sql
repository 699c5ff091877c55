-- How often an event's counter round is the round that started last before it.
-- uses: select_events
SELECT match_key, event_name, count(*) AS n_events, count(*) FILTER (agrees) AS n_agree,
    count(*) FILTER (NOT agrees) AS n_differ, count(*) FILTER (agrees IS NULL) AS n_unknown
FROM (
    SELECT match_key, event_name, total_rounds_played + 1 = (
        SELECT arg_max(round_num, (start, round_num)) FROM rounds r
        WHERE r.match_key = e.match_key AND r.start <= e.tick
    ) AS agrees
    FROM select_events e
    WHERE event_name <> 'player_hurt'
)
GROUP BY ALL
