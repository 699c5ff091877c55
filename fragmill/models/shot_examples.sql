-- What the shot hit model learns from and is measured on.
-- uses: shot_hits
SELECT s.match_key, seq, user_name, weapon, accuracy_penalty, flash_duration, is_airborne AS inair,
    hit, s.tick % 5 = 0 AS held_out
FROM shot_hits s
JOIN player_state p ON p.match_key = s.match_key AND p.tick = s.tick AND p.name = s.user_name
QUALIFY count(*) OVER (PARTITION BY s.match_key, seq) = 1
    AND isfinite(accuracy_penalty) AND isfinite(flash_duration) AND is_airborne IS NOT NULL
