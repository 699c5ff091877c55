-- Matches grouped by the whole sorted list of their kills.
SELECT match_key, min(match_key) OVER copies AS original_key, count(*) OVER copies AS n_copies,
    match_key <> min(match_key) OVER copies AS is_duplicate
FROM (
    SELECT match_key, list_sort(list((tick, attacker_name, victim_name, weapon))) AS content
    FROM kills
    GROUP BY match_key
)
WINDOW copies AS (PARTITION BY content)
