-- uses: leading_areas
SELECT class_code, cbsa_geoid, cbsa_name, grant_year, patent_count
FROM area_panel SEMI JOIN (SELECT * FROM leading_areas WHERE is_default) USING (class_code, cbsa_geoid)
