-- The whole first kill of each round, with the round's freeze end and winner.
SELECT kills.*, freeze_end, winner, tick - freeze_end AS ticks_after_freeze
FROM kills LEFT JOIN rounds USING (match_key, round_num)
QUALIFY row_number() OVER (PARTITION BY match_key, round_num ORDER BY tick, seq) = 1
