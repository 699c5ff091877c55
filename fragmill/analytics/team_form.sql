-- Each team's last ten results and head-to-head record going into every match.
-- uses: team_margins
SELECT match_key, team, opponent, modification_time AS date, margin > 0 AS won,
    count(*) OVER recent AS recent_matches,
    count(*) FILTER (margin > 0) OVER recent AS recent_wins,
    count(*) OVER meetings AS prior_meetings,
    count(*) FILTER (margin > 0) OVER meetings AS prior_wins
FROM team_margins JOIN manifest ON path = '/demos/' || match_key
WINDOW recent AS (
    PARTITION BY team ORDER BY modification_time, match_key
    ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING
), meetings AS (
    PARTITION BY team, opponent ORDER BY modification_time, match_key
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
