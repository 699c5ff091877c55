-- The two teams of each match that has at least two clans.
-- uses: valid_teams
SELECT match_key, a.team_clan_name AS team1, b.team_clan_name AS team2
FROM valid_teams a JOIN valid_teams b USING (match_key)
WHERE a.team_number = 1 AND b.team_number = 2
