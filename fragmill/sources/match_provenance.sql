-- The manifest's recordings with the key, tournament and date that their files give them.
SELECT path[8:] AS match_key, path, split_part(path, '/', 3) AS tournament_id,
    modification_time AS date
FROM manifest
WHERE regexp_full_match(path, '/demos/[^/]+/[^/]+\.dem')
