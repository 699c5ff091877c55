-- Each player's share of rounds with a kill, an assist, survival or an avenged death.
-- uses: enemy_kills, reprisals
WITH merits AS (
    SELECT name,
        EXISTS (FROM enemy_kills k WHERE k.match_key = p.match_key
            AND k.round_num = p.round_num AND k.attacker_name = p.name) AS killed,
        EXISTS (FROM enemy_kills k WHERE k.match_key = p.match_key
            AND k.round_num = p.round_num AND k.assister_name = p.name) AS assisted,
        NOT EXISTS (FROM kills k WHERE k.match_key = p.match_key
            AND k.round_num = p.round_num AND k.victim_name = p.name) AS survived,
        EXISTS (FROM reprisals k WHERE k.match_key = p.match_key
            AND k.round_num = p.round_num AND k.victim_name = p.name) AS traded
    FROM (
        SELECT DISTINCT match_key, round_num, name FROM ticks
        WHERE name IS NOT NULL AND round_num IS NOT NULL AND side IN ('t', 'ct')
    ) p
)
SELECT name, count(*) AS n_rounds,
    count(*) FILTER (killed) AS kill_rounds, count(*) FILTER (assisted) AS assist_rounds,
    count(*) FILTER (survived) AS survived_rounds, count(*) FILTER (traded) AS traded_rounds,
    avg((killed OR assisted OR survived OR traded)::INTEGER) AS contribution_rate
FROM merits
GROUP BY name
