-- Each recording with the number of recordings in its folder.
-- uses: match_provenance
SELECT *, count(*) OVER (PARTITION BY tournament_id) AS folder_recordings
FROM match_provenance
