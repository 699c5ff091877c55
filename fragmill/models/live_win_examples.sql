-- What the live win model learns from and is measured on.
-- uses: round_states
SELECT match_key, kill_seq AS seq, round_num, ct_alive, t_alive, planted,
    winner = 'ct' AS ct_won, round_num % 4 = 0 AS held_out
FROM round_states
WHERE kill_seq IS NOT NULL
