-- Rounds with the name of the team credited with them.
-- uses: starting_sides
SELECT rounds.*,
    CASE WHEN round_num <= 12 AND winner = side_a OR round_num > 12 AND winner <> side_a
        THEN team_a ELSE team_b END AS winner_team_name
FROM rounds LEFT JOIN starting_sides USING (match_key)
