-- The grenades that each side used in each round.
-- uses: detonations
SELECT match_key, round_num, side, winner = side AS won,
    (SELECT count(*) FROM smokes g WHERE g.match_key = r.match_key
        AND g.round_num = r.round_num AND g.thrower_side = r.side) AS n_smokes,
    (SELECT count(*) FROM infernos g WHERE g.match_key = r.match_key
        AND g.round_num = r.round_num AND g.thrower_side = r.side) AS n_infernos,
    (SELECT count(*) FROM detonations g WHERE g.match_key = r.match_key AND g.side = r.side
        AND g.round_num = r.round_num AND event_name = 'hegrenade_detonate') AS n_he,
    (SELECT count(*) FROM detonations g WHERE g.match_key = r.match_key AND g.side = r.side
        AND g.round_num = r.round_num AND event_name = 'flashbang_detonate') AS n_flashes
FROM (SELECT *, unnest(['t', 'ct']) AS side FROM rounds) r
