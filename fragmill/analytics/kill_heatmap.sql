-- Enemy kills and deaths per map, side and cell.
-- uses: enemy_kills
SELECT map_name, side, floor(x / 128)::BIGINT AS cell_x, floor(y / 128)::BIGINT AS cell_y,
    count(*) FILTER (killed) AS n_kills, count(*) FILTER (NOT killed) AS n_deaths
FROM (
    SELECT match_key, round_num, attacker_side AS side, attacker_x AS x, attacker_y AS y,
        true AS killed
    FROM enemy_kills
    UNION ALL SELECT match_key, round_num, victim_side, victim_x, victim_y, false FROM enemy_kills
) JOIN headers USING (match_key)
WHERE round_num IS NOT NULL AND map_name IS NOT NULL AND isfinite(x) AND isfinite(y)
GROUP BY ALL
