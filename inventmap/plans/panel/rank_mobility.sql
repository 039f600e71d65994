-- uses: area_key_ranks
SELECT class_code, grant_year,
    row_number() OVER (
        PARTITION BY class_code, grant_year ORDER BY patent_count DESC, cbsa_geoid, cbsa_name NULLS LAST
    )::INTEGER AS year_rank,
    cbsa_geoid, cbsa_name, patent_count
FROM area_panel JOIN area_key_ranks USING (class_code, cbsa_geoid)
WHERE key_rank <= 10
