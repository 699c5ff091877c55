-- How far each account moves in each round while alive.
WITH kept AS (
    FROM ticks
    WHERE round_num IS NOT NULL AND steamid IS NOT NULL AND health > 0
        AND isfinite(x) AND isfinite(y) AND isfinite(z)
    QUALIFY row_number() OVER (PARTITION BY match_key, round_num, steamid, tick ORDER BY seq) = 1
), steps AS (
    SELECT match_key, round_num, steamid, tick - lag(tick) OVER walk AS gap, sqrt(
        (x - lag(x) OVER walk) ^ 2 + (y - lag(y) OVER walk) ^ 2 + (z - lag(z) OVER walk) ^ 2
    ) AS step
    FROM kept
    WINDOW walk AS (PARTITION BY match_key, round_num, steamid ORDER BY tick)
)
SELECT match_key, round_num, steamid, count(*) AS n_snapshots,
    coalesce(sum(step), 0) AS distance, max(gap) AS longest_gap
FROM steps
GROUP BY ALL
