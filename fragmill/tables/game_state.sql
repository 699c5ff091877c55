-- Players alive at each round's start and after each kill.
SELECT match_key, round_num, NULL::BIGINT AS kill_seq, start AS tick, 5 AS ct_alive, 5 AS t_alive
FROM rounds
UNION ALL
SELECT match_key, round_num, seq, tick,
    5 - (count(*) FILTER (victim_side = 'ct') OVER so_far)::INTEGER,
    5 - (count(*) FILTER (victim_side = 't') OVER so_far)::INTEGER
FROM kills
WINDOW so_far AS (PARTITION BY match_key, round_num ORDER BY tick, seq)
