-- The killer's side's chance of winning the round before and after each kill.
-- uses: round_states
WITH chances AS (
    SELECT ct_alive, t_alive, avg((winner = 'ct')::INTEGER) AS ct_after
    FROM (SELECT DISTINCT match_key, round_num, winner, ct_alive, t_alive FROM round_states)
    GROUP BY ALL
), swings AS (
    SELECT match_key, kill_seq AS seq, ct_after, lag(ct_after) OVER (
        PARTITION BY match_key, round_num ORDER BY kill_seq IS NOT NULL, tick, kill_seq
    ) AS ct_before
    FROM round_states JOIN chances USING (ct_alive, t_alive)
)
SELECT match_key, seq, round_num, attacker_name,
    if(attacker_side = 'ct', ct_before, 1 - ct_before) AS chance_before,
    if(attacker_side = 'ct', ct_after, 1 - ct_after) AS chance_after
FROM kills JOIN swings USING (match_key, seq)
WHERE attacker_side IN ('t', 'ct') AND victim_side IN ('t', 'ct') AND attacker_side <> victim_side
