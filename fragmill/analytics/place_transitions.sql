-- Each side's moves from place to place on each map.
WITH kept AS (
    FROM ticks JOIN headers USING (match_key)
    WHERE round_num IS NOT NULL AND steamid IS NOT NULL AND side IN ('t', 'ct') AND health > 0
        AND place <> '' AND map_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_key, round_num, steamid, tick ORDER BY seq) = 1
), moves AS (
    SELECT map_name, side, from_place, place AS to_place, count(*) AS n_moves
    FROM (
        SELECT *,
            lag(place) OVER (PARTITION BY match_key, round_num, steamid ORDER BY tick) AS from_place
        FROM kept
    )
    WHERE from_place <> place
    GROUP BY ALL
)
SELECT *, n_moves / sum(n_moves) OVER (PARTITION BY map_name, side, from_place) AS share FROM moves
