-- How soon opening kills come and how often they win the round.
-- uses: first_kills
SELECT map_name, attacker_side, victim_place, count(*) AS n_entries,
    count(*) FILTER (attacker_side = winner) AS n_won,
    avg((attacker_side = winner)::INTEGER) AS win_rate,
    median(ticks_after_freeze::DOUBLE) AS median_ticks
FROM first_kills LEFT JOIN headers USING (match_key)
WHERE winner IN ('t', 'ct') AND attacker_side <> victim_side
GROUP BY ALL
