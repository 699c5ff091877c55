-- Deaths that a teammate avenged within five seconds.
-- uses: reprisals
SELECT * EXCLUDE (by_teammate) FROM reprisals
WHERE by_teammate
QUALIFY row_number() OVER (PARTITION BY match_key, seq ORDER BY delay_ticks, trade_seq) = 1
