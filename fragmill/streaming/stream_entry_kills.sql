-- Each round's opening kill once all kills have arrived.
-- uses: first_kills
SELECT match_key, round_num, seq, tick, attacker_name, attacker_side, victim_name, weapon,
    ticks_after_freeze
FROM first_kills
