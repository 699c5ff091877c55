-- For each setup, the nearest one of another match on the same map.
-- uses: round_setups
SELECT a.match_key, a.round_num, map_name,
    b.match_key AS similar_match_key, b.round_num AS similar_round_num,
    sqrt(
        (a.t_x - b.t_x) ^ 2 + (a.t_y - b.t_y) ^ 2 + (a.ct_x - b.ct_x) ^ 2 + (a.ct_y - b.ct_y) ^ 2
    ) AS distance
FROM round_setups a JOIN round_setups b USING (map_name)
WHERE a.match_key <> b.match_key
QUALIFY row_number() OVER (
    PARTITION BY a.match_key, a.round_num ORDER BY distance, b.match_key, b.round_num) = 1
