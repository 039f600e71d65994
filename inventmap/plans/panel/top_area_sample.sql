-- uses: area_key_ranks
SELECT area_panel.*
FROM area_panel JOIN area_key_ranks USING (class_code, cbsa_geoid)
WHERE key_rank <= 40
