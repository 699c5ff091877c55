-- Explosive grenade blasts, their damage and the smokes popped, per map cell.
-- uses: he_grenades
SELECT map_name,
    floor(detonation_x / 256)::BIGINT AS cell_x, floor(detonation_y / 256)::BIGINT AS cell_y,
    count(*) AS n_blasts, count(*) FILTER (damage_dealt > 0) AS n_damaging,
    count(*) FILTER (smoke_popped) AS n_popped, avg(damage_dealt) AS mean_damage
FROM he_grenades JOIN headers USING (match_key)
WHERE map_name IS NOT NULL AND isfinite(detonation_x) AND isfinite(detonation_y)
GROUP BY ALL
