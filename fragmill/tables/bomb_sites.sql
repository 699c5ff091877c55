-- Rounds with the place that their plant events name most often.
WITH sites AS (
    SELECT match_key, tick, user_place FROM event_log
    WHERE event_name = 'bomb_planted' AND user_side = 't'
    GROUP BY match_key, tick, user_place
    QUALIFY row_number() OVER (
        PARTITION BY match_key, tick ORDER BY count(*) DESC, user_place NULLS LAST) = 1
)
SELECT r.* EXCLUDE (bomb_site), s.user_place AS bomb_site
FROM rounds r LEFT JOIN sites s ON s.match_key = r.match_key AND s.tick = r.bomb_plant
