-- Each match as both of its teams saw it.
-- uses: match_results
SELECT match_key, team_a AS team, team_b AS opponent, a_rounds - b_rounds AS margin
FROM match_results
UNION ALL
SELECT match_key, team_b, team_a, b_rounds - a_rounds FROM match_results
