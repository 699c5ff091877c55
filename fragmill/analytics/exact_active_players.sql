-- The true counts that the monthly sketches estimate.
WITH active AS (
    SELECT DISTINCT strftime(modification_time, '%Y-%m') AS month, match_key, steamid
    FROM ticks JOIN manifest ON path = '/demos/' || match_key
    WHERE steamid IS NOT NULL AND side IN ('t', 'ct')
)
SELECT month, count(DISTINCT match_key) AS n_matches, count(DISTINCT steamid) AS active_players,
    (SELECT count(DISTINCT steamid) FROM active b WHERE b.month <= a.month) AS players_to_date
FROM active a
GROUP BY month
