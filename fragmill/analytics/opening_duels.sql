-- Each player's first duels of a round, by side.
-- uses: first_kills
WITH duels AS (
    FROM first_kills WHERE winner IN ('t', 'ct') AND attacker_side <> victim_side
)
SELECT name, side, count(*) FILTER (won) AS duels_won, count(*) FILTER (NOT won) AS duels_lost,
    avg(won::INTEGER) AS success_rate, count(*) FILTER (won AND side = winner) AS rounds_converted
FROM (
    SELECT attacker_name AS name, attacker_side AS side, true AS won, winner FROM duels
    UNION ALL SELECT victim_name, victim_side, false, winner FROM duels
)
WHERE name IS NOT NULL
GROUP BY ALL
