WITH rivals AS (
    SELECT * FROM area_panel WHERE contains(cbsa_name, 'Varnholt') OR contains(cbsa_name, 'Quillmere')
)
SELECT class_code, grant_year, cbsa_name, avg(patent_count) AS mean_count
FROM (SELECT DISTINCT class_code, grant_year FROM rivals)
JOIN (SELECT DISTINCT class_code, cbsa_name FROM rivals) USING (class_code)
LEFT JOIN rivals USING (class_code, grant_year, cbsa_name)
GROUP BY 1, 2, 3
