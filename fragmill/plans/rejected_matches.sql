-- Every reason why a recording cannot be loaded.
-- uses: match_provenance, team_pair
SELECT match_key, 'fewer_than_two_teams' AS reason FROM match_provenance
WHERE match_key NOT IN (SELECT match_key FROM team_pair)
UNION ALL
SELECT match_key, 'missing_map_name' FROM match_provenance
WHERE match_key NOT IN (SELECT match_key FROM headers WHERE map_name IS NOT NULL)
UNION ALL
SELECT match_key, 'equip_value_overflow' FROM match_provenance
WHERE match_key IN (
    SELECT match_key FROM ticks WHERE current_equip_value NOT BETWEEN -32768 AND 32767
)
