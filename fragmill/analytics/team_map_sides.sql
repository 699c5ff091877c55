-- Each team's round win rate by map and side, beside that of all teams.
-- uses: credited_rounds
WITH played AS (
    SELECT *, (side_a = 't') = (round_num <= 12) AS a_attacks
    FROM credited_rounds JOIN headers USING (match_key)
    WHERE side_a IN ('t', 'ct') AND map_name IS NOT NULL
), records AS (
    SELECT team, map_name, if(attacks, 't', 'ct') AS side,
        count(*) AS n_rounds, count(*) FILTER (won) AS n_won
    FROM (
        SELECT team_a AS team, map_name, a_attacks AS attacks, a_won AS won FROM played
        UNION ALL SELECT team_b, map_name, NOT a_attacks, NOT a_won FROM played
    )
    GROUP BY ALL
)
SELECT *, n_won / n_rounds AS win_rate,
    sum(n_won) OVER everyone / sum(n_rounds) OVER everyone AS map_win_rate
FROM records
WINDOW everyone AS (PARTITION BY map_name, side)
