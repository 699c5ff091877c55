-- Every state that a decided round passes through, its start included.
-- uses: game_state
SELECT g.*, winner, coalesce(kill_seq IS NOT NULL AND bomb_plant <= tick, false) AS planted
FROM game_state g JOIN rounds USING (match_key, round_num)
WHERE winner IN ('t', 'ct')
