-- The ct win rate from each players-alive state.
-- uses: round_states
SELECT ct_alive, t_alive, planted, count(*) AS n_rounds,
    count(*) FILTER (winner = 'ct') AS ct_wins, avg((winner = 'ct')::INTEGER) AS ct_win_rate
FROM (SELECT DISTINCT match_key, round_num, winner, ct_alive, t_alive, planted FROM round_states)
WHERE ct_alive >= 0 AND t_alive >= 0
GROUP BY ALL
