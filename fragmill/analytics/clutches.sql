-- A side's fourth death while opponents are still alive, and who is left.
WITH deaths AS (
    SELECT match_key, round_num, victim_side AS side, tick, victim_name, winner,
        row_number() OVER (PARTITION BY match_key, round_num, victim_side ORDER BY tick, seq)
            AS own,
        row_number() OVER (PARTITION BY match_key, round_num ORDER BY tick, seq) AS total
    FROM kills JOIN rounds USING (match_key, round_num)
    WHERE winner IN ('t', 'ct') AND victim_side IN ('t', 'ct')
), remaining AS (
    SELECT match_key, round_num, side, name FROM ticks WHERE name IS NOT NULL
    EXCEPT SELECT match_key, round_num, side, victim_name FROM deaths WHERE own <= 4
)
SELECT match_key, round_num, side, tick,
    (SELECT if(count(*) = 1, min(name), NULL) FROM remaining r
     WHERE r.match_key = d.match_key AND r.round_num = d.round_num AND r.side = d.side) AS name,
    (5 - (total - own))::INTEGER AS n_opponents, side = winner AS won
FROM deaths d
WHERE own = 4 AND total - own < 5
