-- Plants, round endings and time to plant per map and bomb site.
-- uses: bomb_sites
SELECT map_name, bomb_site, count(*) AS n_plants,
    count(*) FILTER (winner = 't') AS t_wins, count(*) FILTER (winner = 'ct') AS ct_wins,
    count(*) FILTER (reason = 'bomb_defused') AS n_defused,
    count(*) FILTER (reason = 'bomb_exploded') AS n_exploded,
    avg(bomb_plant - freeze_end) AS mean_ticks_to_plant
FROM bomb_sites LEFT JOIN headers USING (match_key)
WHERE bomb_plant IS NOT NULL
GROUP BY ALL
