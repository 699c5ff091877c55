-- What the warehouse holds of every recording once the whole manifest has arrived.
-- uses: match_provenance, build_warehouse
SELECT match_key, count(n_rows) > 0 AS loaded,
    coalesce(max(n_rows) FILTER (table_name = 'rounds'), 0) AS n_rounds,
    coalesce(max(n_rows) FILTER (table_name = 'game_state'), 0) AS n_game_state,
    coalesce(max(n_rows) FILTER (table_name = 'he_grenades'), 0) AS n_he_grenades
FROM match_provenance LEFT JOIN build_warehouse USING (match_key)
GROUP BY match_key
