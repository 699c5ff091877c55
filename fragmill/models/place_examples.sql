-- What the place model learns from, is measured on and fills in.
SELECT match_key, seq, map_name, x, y, z, nullif(place, '') AS place,
    coalesce(ticks.place <> '' AND round_num % 10 = 0, false) AS held_out
FROM ticks JOIN headers USING (match_key)
WHERE isfinite(x) AND isfinite(y) AND isfinite(z) AND map_name IS NOT NULL
