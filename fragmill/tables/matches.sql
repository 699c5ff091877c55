-- The accepted recordings, numbered by date within their fixture.
-- uses: match_provenance, team_pair, rejected_matches
SELECT match_key,
    printf('%s-%04d', fixture, row_number() OVER (PARTITION BY fixture ORDER BY date, match_key))
        AS match_id,
    tournament_id, date, team1, team2, map_name
FROM (
    SELECT *, tournament_id || '-' || map_name || '-' || team1 || '-vs-' || team2 AS fixture
    FROM match_provenance JOIN team_pair USING (match_key) JOIN headers USING (match_key)
    WHERE match_key NOT IN (SELECT match_key FROM rejected_matches)
)
