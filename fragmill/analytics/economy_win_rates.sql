-- The ct win rate by both sides' equipment band.
-- uses: round_equipment
SELECT round_num IN (1, 13) AS pistol,
    floor(t_equip_value / 5000)::BIGINT * 5000 AS t_band,
    floor(ct_equip_value / 5000)::BIGINT * 5000 AS ct_band,
    count(*) AS n_rounds, count(*) FILTER (winner = 'ct') AS ct_wins,
    avg((winner = 'ct')::INTEGER) AS ct_win_rate
FROM round_equipment
WHERE winner IN ('t', 'ct') AND t_equip_value IS NOT NULL AND ct_equip_value IS NOT NULL
GROUP BY ALL
