-- The ten best players of each tournament by kills minus deaths.
-- uses: enemy_kills
WITH totals AS (
    SELECT split_part(match_key, '/', 1) AS tournament_id, name,
        count(*) FILTER (killed) AS n_kills, count(*) FILTER (NOT killed) AS n_deaths
    FROM (
        SELECT match_key, round_num, attacker_name AS name, true AS killed FROM enemy_kills
        UNION ALL SELECT match_key, round_num, victim_name, false FROM kills
    )
    WHERE round_num IS NOT NULL AND name IS NOT NULL
    GROUP BY ALL
)
SELECT tournament_id, (row_number() OVER best_first)::INTEGER AS standing,
    name, n_kills, n_deaths, n_kills - n_deaths AS kill_diff
FROM totals
WINDOW best_first AS (
    PARTITION BY tournament_id ORDER BY n_kills - n_deaths DESC, n_kills DESC, name
)
QUALIFY standing <= 10
