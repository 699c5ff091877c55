-- The bomb events of accepted recordings with their match id.
-- uses: matches
SELECT bomb_events.*, match_id FROM bomb_events JOIN matches USING (match_key)
