-- uses: leading_areas
SELECT cbsa_geoid, cbsa_name, grant_year, class_code, class_label, patent_count
FROM area_panel
WHERE cbsa_geoid = (SELECT cbsa_geoid FROM leading_areas WHERE class_code = '244' AND area_rank = 1)
