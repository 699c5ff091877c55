-- Each match's clan names, and which two become its teams.
SELECT match_key, team_clan_name, n_teams,
    CASE WHEN n_teams >= 2 AND n <= 2 THEN n::INTEGER END AS team_number
FROM (
    SELECT *, count(*) OVER (PARTITION BY match_key) AS n_teams,
        row_number() OVER (PARTITION BY match_key ORDER BY team_clan_name) AS n
    FROM (SELECT DISTINCT match_key, team_clan_name FROM ticks WHERE team_clan_name <> '')
)
