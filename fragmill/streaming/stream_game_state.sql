-- Each round's living players once all kills have arrived.
SELECT match_key, round_num,
    (5 - count(*) FILTER (victim_side = 'ct'))::INTEGER AS ct_alive,
    (5 - count(*) FILTER (victim_side = 't'))::INTEGER AS t_alive,
    count(*) AS n_kills, max(tick) AS last_tick
FROM kills
GROUP BY ALL
