-- uses: area_series, area_class_mix
SELECT * FROM area_series WHERE cbsa_geoid IN (SELECT cbsa_geoid FROM area_class_mix)
