-- One count for each class, area and year.
SELECT class_code, cbsa_geoid, grant_year, sum(patent_count) AS patent_count
FROM area_panel
GROUP BY 1, 2, 3
