-- Accounts and names, grouped by everything that they are chained to.
WITH RECURSIVE aliases AS (
    SELECT DISTINCT steamid, name FROM ticks WHERE steamid IS NOT NULL AND name <> ''
), reachable AS (
    SELECT steamid, steamid AS other FROM aliases
    UNION
    SELECT r.steamid, b.steamid
    FROM reachable r JOIN aliases a ON a.steamid = r.other JOIN aliases b ON b.name = a.name
)
SELECT steamid, name, identity_id,
    count(DISTINCT steamid) OVER (PARTITION BY identity_id) AS n_accounts,
    count(DISTINCT name) OVER (PARTITION BY identity_id) AS n_names
FROM aliases
JOIN (SELECT steamid, min(other) AS identity_id FROM reachable GROUP BY steamid) USING (steamid)
