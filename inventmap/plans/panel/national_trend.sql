SELECT class_code, grant_year, sum(patent_count) AS patent_count
FROM area_panel
GROUP BY 1, 2
