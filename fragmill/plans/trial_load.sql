-- What a trial load stores of the first ten recordings.
-- uses: match_provenance, build_warehouse
SELECT match_key, count(n_rows) > 0 AS loaded,
    coalesce(max(n_rows) FILTER (table_name = 'rounds'), 0) AS n_rounds,
    coalesce(max(n_rows) FILTER (table_name = 'kills'), 0) AS n_kills,
    coalesce(max(n_rows) FILTER (table_name = 'flashbangs'), 0) AS n_flashbangs
FROM (FROM match_provenance ORDER BY match_key LIMIT 10)
LEFT JOIN build_warehouse USING (match_key)
GROUP BY match_key
