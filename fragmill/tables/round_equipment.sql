-- Rounds with each side's equipment at freeze end.
WITH totals AS (
    SELECT match_key, round_num, side, sum(coalesce(current_equip_value, 0))::BIGINT AS total
    FROM ticks t
    WHERE tick IN (SELECT freeze_end FROM rounds r WHERE r.match_key = t.match_key)
    GROUP BY ALL
)
SELECT rounds.*, t.total AS t_equip_value, ct.total AS ct_equip_value
FROM rounds
LEFT JOIN (FROM totals WHERE side = 't') t USING (match_key, round_num)
LEFT JOIN (FROM totals WHERE side = 'ct') ct USING (match_key, round_num)
