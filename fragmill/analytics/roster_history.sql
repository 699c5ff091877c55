-- Each account's spells with a team.
WITH teams AS (
    SELECT match_key, steamid, team_clan_name AS team FROM ticks
    WHERE steamid IS NOT NULL AND side IN ('t', 'ct') AND team_clan_name <> ''
    GROUP BY match_key, steamid, team_clan_name
    QUALIFY row_number() OVER (
        PARTITION BY match_key, steamid ORDER BY count(*) DESC, team_clan_name) = 1
), moves AS (
    SELECT steamid, team, match_key, modification_time AS date, team IS DISTINCT FROM
        lag(team) OVER (PARTITION BY steamid ORDER BY modification_time, match_key) AS moved
    FROM teams JOIN manifest ON path = '/demos/' || match_key
), spells AS (
    SELECT steamid, spell::INTEGER AS spell, team, count(*) AS n_matches, min(date) AS valid_from
    FROM (
        SELECT *,
            count(*) FILTER (moved) OVER (PARTITION BY steamid ORDER BY date, match_key) AS spell
        FROM moves
    )
    GROUP BY ALL
)
SELECT *, lead(valid_from) OVER (PARTITION BY steamid ORDER BY spell) AS valid_to FROM spells
