-- Each match's score, half-time score, winner and longest streak.
-- uses: credited_rounds
WITH marked AS (
    SELECT *, row_number() OVER (PARTITION BY match_key ORDER BY round_num)
        - row_number() OVER (PARTITION BY match_key, a_won ORDER BY round_num) AS streak
    FROM credited_rounds
)
SELECT match_key, team_a, team_b,
    count(*) FILTER (a_won) AS a_rounds, count(*) FILTER (NOT a_won) AS b_rounds,
    count(*) FILTER (a_won AND round_num <= 12) AS a_first_half,
    count(*) FILTER (NOT a_won AND round_num <= 12) AS b_first_half,
    CASE sign(a_rounds - b_rounds) WHEN 1 THEN team_a WHEN -1 THEN team_b END AS winner_team,
    max(length) AS longest_streak
FROM (SELECT *, count(*) OVER (PARTITION BY match_key, a_won, streak) AS length FROM marked)
GROUP BY match_key, team_a, team_b
