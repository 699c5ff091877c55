-- Each player's totals over the distinct kills.
WITH once AS (
    SELECT DISTINCT match_key, tick, attacker_name, attacker_side, victim_name, victim_side,
        headshot
    FROM kills
)
SELECT name, count(*) FILTER (killed) AS n_kills,
    count(*) FILTER (killed AND headshot) AS n_headshots, count(*) FILTER (died) AS n_deaths
FROM (
    SELECT attacker_name AS name, attacker_side <> victim_side AS killed, headshot, false AS died
    FROM once
    UNION ALL SELECT victim_name, false, false, true FROM once
)
WHERE name IS NOT NULL
GROUP BY name
