-- What the round win model learns from and is measured on.
-- uses: round_equipment
SELECT match_key, round_num, map_name, t_equip_value, ct_equip_value,
    winner = 'ct' AS ct_won, round_num % 4 = 0 AS held_out
FROM round_equipment LEFT JOIN headers USING (match_key)
WHERE winner IN ('t', 'ct') AND t_equip_value IS NOT NULL AND ct_equip_value IS NOT NULL
