SELECT *, area_rank <= 5 AS is_default
FROM (
    SELECT class_code,
        row_number() OVER (PARTITION BY class_code ORDER BY sum(patent_count) DESC, cbsa_geoid, cbsa_name)::INTEGER
            AS area_rank,
        cbsa_geoid, cbsa_name, sum(patent_count) AS total_patents
    FROM area_panel
    WHERE cbsa_name IS NOT NULL
    GROUP BY class_code, cbsa_geoid, cbsa_name
)
WHERE area_rank <= 60
