-- Snapshots of living players during live play per map, side and cell.
SELECT *, n_snapshots / sum(n_snapshots) OVER (PARTITION BY map_name, side) AS share
FROM (
    SELECT map_name, side, floor(x / 128)::BIGINT AS cell_x, floor(y / 128)::BIGINT AS cell_y,
        count(*) AS n_snapshots, count(DISTINCT (match_key, round_num)) AS n_rounds
    FROM ticks JOIN rounds USING (match_key, round_num) JOIN headers USING (match_key)
    WHERE side IN ('t', 'ct') AND health > 0 AND isfinite(x) AND isfinite(y)
        AND map_name IS NOT NULL AND tick BETWEEN freeze_end AND round_end
    GROUP BY ALL
)
