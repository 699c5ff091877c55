-- The first clan seen in each match, its side then, and the next clan seen.
SELECT match_key, team_clan_name AS team_a, side AS side_a,
    (SELECT arg_min(b.team_clan_name, b.seq) FROM ticks b
     WHERE b.match_key = a.match_key AND b.team_clan_name NOT IN ('', a.team_clan_name)) AS team_b
FROM (
    SELECT * FROM ticks WHERE team_clan_name <> ''
    QUALIFY row_number() OVER (PARTITION BY match_key ORDER BY seq) = 1
) a
