-- Repeated rows, late rows and rows of unknown rounds per raw table and match.
WITH logged AS (
    SELECT 'ticks' AS table_name, * FROM ticks
    UNION ALL BY NAME SELECT 'kills' AS table_name, * FROM kills
    UNION ALL BY NAME SELECT 'damages' AS table_name, * FROM damages
    UNION ALL BY NAME SELECT 'bomb_events' AS table_name, * FROM bomb_events
    UNION ALL BY NAME SELECT 'smokes' AS table_name, *, start_tick AS tick FROM smokes
    UNION ALL BY NAME SELECT 'infernos' AS table_name, *, start_tick AS tick FROM infernos
), different AS (
    SELECT table_name, match_key, count(*) AS n_different
    FROM (SELECT DISTINCT * EXCLUDE (seq) FROM logged)
    GROUP BY ALL
), flagged AS (
    SELECT table_name, l.match_key, r.round_num IS NULL AS unknown_round,
        tick < max(tick) OVER (PARTITION BY table_name, l.match_key ORDER BY seq) AS late
    FROM logged l LEFT JOIN rounds r ON r.match_key = l.match_key AND r.round_num = l.round_num
)
SELECT table_name, match_key, count(*) AS n_rows, count(*) - n_different AS n_repeats,
    count(*) FILTER (late) AS n_late, count(*) FILTER (unknown_round) AS n_unknown_round,
    '/demos/' || match_key IN (SELECT path FROM manifest) AS listed
FROM flagged JOIN different USING (table_name, match_key)
GROUP BY table_name, match_key, n_different
