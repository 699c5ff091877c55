-- The rounds of accepted recordings with their match id.
-- uses: matches
SELECT rounds.*, match_id FROM rounds JOIN matches USING (match_key)
