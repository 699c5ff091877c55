-- Each weapon's hit rate and damage by the shooter's state.
-- uses: shots
SELECT weapon, if(isnan(flash_duration), NULL, flash_duration > 0) AS flashed, inair,
    count(*) AS n_shots, count(*) FILTER (damage_dealt > 0) AS n_hits,
    avg((damage_dealt > 0)::INTEGER) AS hit_rate, sum(damage_dealt)::BIGINT AS damage,
    avg(accuracy_penalty) FILTER (isfinite(accuracy_penalty)) AS mean_penalty
FROM shots
GROUP BY ALL
