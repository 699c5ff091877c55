-- The routes of at least 1% of each map's attacking walks.
WITH arrivals AS (
    FROM ticks JOIN headers USING (match_key)
    WHERE side = 't' AND health > 0 AND round_num IS NOT NULL AND steamid IS NOT NULL
        AND place <> '' AND map_name IS NOT NULL
    QUALIFY place IS DISTINCT FROM
        lag(place) OVER (PARTITION BY match_key, round_num, steamid ORDER BY tick, seq)
), walks AS (
    SELECT map_name, string_agg(place, '>' ORDER BY tick, seq) AS route,
        count(*) OVER (PARTITION BY map_name) AS n_walks
    FROM arrivals
    GROUP BY map_name, match_key, round_num, steamid
)
SELECT map_name, route, n_walks, count(*) AS n_estimated
FROM walks
GROUP BY map_name, route, n_walks
HAVING count(*) * 100 >= n_walks
