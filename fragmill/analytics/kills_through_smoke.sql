-- Kills whose line of fire passed within 120 units of a live smoke's centre.
WITH pairs AS (
    SELECT k.match_key, k.seq, k.tick, attacker_name, victim_name, weapon,
        victim_x - attacker_x AS dx, victim_y - attacker_y AS dy, victim_z - attacker_z AS dz,
        x - attacker_x AS cx, y - attacker_y AS cy, z - attacker_z AS cz
    FROM kills k JOIN smokes s ON s.match_key = k.match_key
    WHERE k.tick BETWEEN s.start_tick AND s.end_tick
), projected AS (
    SELECT *, dx * dx + dy * dy + dz * dz AS reach,
        if(reach = 0, 0, greatest(0, least(1, (cx * dx + cy * dy + cz * dz) / reach))) AS along
    FROM pairs
    WHERE isfinite(dx + dy + dz + cx + cy + cz)
)
SELECT match_key, seq, tick, attacker_name, victim_name, weapon, count(*) AS n_smokes
FROM projected
WHERE sqrt((cx - along * dx) ^ 2 + (cy - along * dy) ^ 2 + (cz - along * dz) ^ 2) < 120
GROUP BY ALL
