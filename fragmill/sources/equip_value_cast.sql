-- Equipment values in 16 bits, flagged where they do not fit.
SELECT match_key, seq, try_cast(current_equip_value AS SMALLINT) AS current_equip_value,
    coalesce(ticks.current_equip_value NOT BETWEEN -32768 AND 32767, false) AS equip_overflow
FROM ticks
