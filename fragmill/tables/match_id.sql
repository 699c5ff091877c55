-- The id of each accepted recording.
-- uses: matches
SELECT match_key, match_id FROM matches
