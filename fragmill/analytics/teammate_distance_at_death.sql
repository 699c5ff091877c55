-- Each victim's living teammates, by their last snapshots of at most ten seconds before.
WITH deaths AS (
    FROM kills
    WHERE round_num IS NOT NULL AND victim_steamid IS NOT NULL AND victim_side IS NOT NULL
        AND isfinite(victim_x) AND isfinite(victim_y) AND isfinite(victim_z)
), latest AS (
    SELECT d.match_key, d.seq,
        side = victim_side AND health > 0 AND isfinite(x) AND isfinite(y) AND isfinite(z)
            AS is_mate,
        sqrt((x - victim_x) ^ 2 + (y - victim_y) ^ 2 + (z - victim_z) ^ 2) AS distance
    FROM deaths d JOIN ticks t USING (match_key, round_num)
    WHERE t.steamid <> d.victim_steamid AND d.tick - t.tick BETWEEN 0 AND 640
    QUALIFY row_number() OVER (
        PARTITION BY d.match_key, d.seq, t.steamid ORDER BY t.tick DESC, t.seq DESC) = 1
)
SELECT match_key, seq, round_num, victim_steamid, count(*) FILTER (is_mate) AS n_teammates,
    min(distance) FILTER (is_mate) AS nearest_distance
FROM deaths LEFT JOIN latest USING (match_key, seq)
GROUP BY ALL
