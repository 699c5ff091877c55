-- Each match's enemy hits, split wherever five seconds pass without one.
WITH paced AS (
    SELECT *, tick - lag(tick) OVER (PARTITION BY match_key ORDER BY tick, seq) AS gap
    FROM damages
    WHERE attacker_side <> victim_side
)
SELECT match_key, min(tick) AS first_tick, max(tick) AS last_tick, count(*) AS n_hits,
    coalesce(sum(dmg_health), 0)::BIGINT AS damage
FROM (
    SELECT *, count(*) FILTER (gap >= 320) OVER (PARTITION BY match_key ORDER BY tick) AS firefight
    FROM paced
)
GROUP BY match_key, firefight
