-- Each tournament's teams ranked by matches won and round difference.
-- uses: team_margins
SELECT *,
    (rank() OVER (PARTITION BY tournament_id ORDER BY won DESC, round_diff DESC))::INTEGER
        AS standing
FROM (
    SELECT split_part(match_key, '/', 1) AS tournament_id, team,
        count(*) FILTER (margin > 0) AS won, count(*) FILTER (margin = 0) AS drawn,
        count(*) FILTER (margin < 0) AS lost, sum(margin)::BIGINT AS round_diff
    FROM team_margins
    GROUP BY ALL
)
