-- Rounds with their winning team, equipment and corrected bomb site.
-- uses: round_winner, round_equipment, bomb_sites
SELECT w.* EXCLUDE (bomb_site), e.t_equip_value, e.ct_equip_value, b.bomb_site
FROM round_winner w
JOIN round_equipment e USING (match_key, round_num)
JOIN bomb_sites b USING (match_key, round_num)
