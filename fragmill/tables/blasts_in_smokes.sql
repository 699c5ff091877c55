-- Each pair of an explosive grenade's blast and a live smoke around it.
SELECT e.match_key, e.seq AS blast_seq, s.seq AS smoke_seq, e.tick, e.user_name, s.start_tick
FROM event_log e JOIN smokes s ON s.match_key = e.match_key
WHERE e.event_name = 'hegrenade_detonate' AND e.tick BETWEEN s.start_tick AND s.end_tick
    AND sqrt((e.x - s.x) ^ 2 + (e.y - s.y) ^ 2 + (e.z - s.z) ^ 2) < 120
