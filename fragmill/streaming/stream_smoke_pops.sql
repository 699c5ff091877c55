-- Each pair of a blast and a smoke that it popped once both feeds have arrived.
-- uses: blasts_in_smokes
SELECT match_key, blast_seq, smoke_seq, tick, user_name AS thrower_name,
    tick - start_tick AS smoke_age
FROM blasts_in_smokes
