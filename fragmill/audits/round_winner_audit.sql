-- Each won round's credited team beside the clan seen on the winning side.
-- uses: round_winner
WITH observed AS (
    SELECT match_key, round_num, side AS winner, team_clan_name FROM ticks
    WHERE team_clan_name <> ''
    GROUP BY match_key, round_num, side, team_clan_name
    QUALIFY row_number() OVER (
        PARTITION BY match_key, round_num, side ORDER BY count(*) DESC, team_clan_name) = 1
)
SELECT match_key, round_num, winner_team_name AS credited_team, team_clan_name AS observed_team,
    winner_team_name = team_clan_name AS agrees
FROM round_winner LEFT JOIN observed USING (match_key, round_num, winner)
WHERE winner IS NOT NULL
