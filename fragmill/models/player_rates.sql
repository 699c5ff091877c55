-- What playing styles are clustered by.
SELECT name,
    (SELECT count(*) FROM kills WHERE attacker_name = name) / n_rounds AS kill_rate,
    (SELECT count(*) FROM kills WHERE attacker_name = name AND headshot) / n_rounds
        AS headshot_rate,
    (SELECT count(*) FROM kills WHERE victim_name = name) / n_rounds AS death_rate,
    (SELECT count(*) FROM smokes WHERE thrower_name = name) / n_rounds AS smoke_rate
FROM (
    SELECT name, count(DISTINCT (match_key, round_num)) AS n_rounds FROM ticks
    WHERE name IS NOT NULL AND round_num IS NOT NULL AND side IN ('t', 'ct')
    GROUP BY name
)
WHERE n_rounds >= 20
