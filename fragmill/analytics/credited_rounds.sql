-- The rounds that can be credited to one of two known teams.
-- uses: round_winner, starting_sides
SELECT match_key, round_num, team_a, team_b, side_a, winner_team_name = team_a AS a_won
FROM round_winner JOIN starting_sides USING (match_key)
WHERE winner IS NOT NULL AND team_b IS NOT NULL AND side_a IS NOT NULL
