-- The ticks and throwers with a blast inside a live smoke.
-- uses: blasts_in_smokes
SELECT match_key, tick, user_name, count(DISTINCT smoke_seq) AS n_smokes
FROM blasts_in_smokes
GROUP BY ALL
