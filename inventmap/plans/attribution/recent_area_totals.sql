-- uses: build_recent_area_tables
SELECT cbsa_geoid, cbsa_name, grant_year, round(sum(patent_count), 3) AS patent_count, 'B64' AS class_code,
    'Aerospace (CPC B64)' AS class_label, 'Aeronautics & Astronautics' AS category,
    'Metropolitan Statistical Area' AS area_level
FROM build_recent_area_tables
GROUP BY 1, 2, 3
