-- Where each side's living players stood, on average, 10 to 30 seconds into each round.
SELECT match_key, round_num, map_name,
    avg(x) FILTER (side = 't') AS t_x, avg(y) FILTER (side = 't') AS t_y,
    avg(x) FILTER (side = 'ct') AS ct_x, avg(y) FILTER (side = 'ct') AS ct_y
FROM ticks JOIN rounds USING (match_key, round_num) JOIN headers USING (match_key)
WHERE health > 0 AND isfinite(x) AND isfinite(y) AND tick - freeze_end BETWEEN 640 AND 1920
    AND map_name IS NOT NULL
GROUP BY match_key, round_num, map_name
HAVING t_x IS NOT NULL AND ct_x IS NOT NULL
