-- Connected groups of each map's dense smoke cells.
WITH RECURSIVE dense AS (
    SELECT map_name, {cell_x: floor(x / 32)::BIGINT, cell_y: floor(y / 32)::BIGINT} AS cell,
        count(*) AS n, sum(x) AS sum_x, sum(y) AS sum_y
    FROM smokes JOIN headers USING (match_key)
    WHERE map_name IS NOT NULL AND isfinite(x) AND isfinite(y)
    GROUP BY map_name, cell
    QUALIFY n >= 3 AND n * 1000 >= sum(n) OVER (PARTITION BY map_name)
), reachable AS (
    SELECT map_name, cell, cell AS other FROM dense
    UNION
    SELECT r.map_name, r.cell, d.cell
    FROM reachable r JOIN dense d ON d.map_name = r.map_name
        AND abs(d.cell.cell_x - r.other.cell_x) <= 1 AND abs(d.cell.cell_y - r.other.cell_y) <= 1
)
SELECT map_name, spot.cell_x, spot.cell_y, count(*) AS n_cells, sum(n)::BIGINT AS n_smokes,
    sum(sum_x) / sum(n) AS centre_x, sum(sum_y) / sum(n) AS centre_y
FROM dense
JOIN (SELECT map_name, cell, min(other) AS spot FROM reachable GROUP BY ALL) USING (map_name, cell)
GROUP BY ALL
