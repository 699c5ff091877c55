-- Each weapon's hit rate by a shot's number within its burst.
-- uses: shot_hits
WITH paced AS (
    SELECT *, tick - lag(tick) OVER (PARTITION BY match_key, user_name, weapon ORDER BY tick) AS gap
    FROM (SELECT DISTINCT * EXCLUDE (seq) FROM shot_hits)
    WHERE user_name IS NOT NULL AND weapon IS NOT NULL
), bursts AS (
    SELECT *, count(*) FILTER (gap > 32)
        OVER (PARTITION BY match_key, user_name, weapon ORDER BY tick) AS burst
    FROM paced
), numbered AS (
    SELECT *, row_number()
        OVER (PARTITION BY match_key, user_name, weapon, burst ORDER BY tick) AS shot_number
    FROM bursts
)
SELECT weapon, shot_number, count(*) AS n_shots, count(*) FILTER (hit) AS n_hits,
    avg(hit::INTEGER) AS hit_rate
FROM numbered
GROUP BY ALL
