-- Each enemy kill paired with every enemy kill of its attacker in the next five seconds.
-- uses: enemy_kills
SELECT k.match_key, k.seq, k.round_num, k.victim_name, k.attacker_name, r.seq AS trade_seq,
    r.attacker_name AS avenger_name, r.tick - k.tick AS delay_ticks,
    r.attacker_side = k.victim_side AS by_teammate
FROM enemy_kills k JOIN enemy_kills r
    ON r.match_key = k.match_key AND r.round_num = k.round_num AND r.victim_name = k.attacker_name
WHERE (r.tick, r.seq) > (k.tick, k.seq) AND r.tick - k.tick <= 320
