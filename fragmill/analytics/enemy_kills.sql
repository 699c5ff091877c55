-- The kills whose attacker and victim are on known, different sides.
SELECT * FROM kills WHERE attacker_side <> victim_side
