-- uses: recent_patent_areas
SELECT cbsa_geoid, cbsa_name, grant_year, category, sum(1 / areas) AS patent_count
FROM (SELECT *, count(*) OVER (PARTITION BY patent_id) AS areas FROM recent_patent_areas)
GROUP BY 1, 2, 3, 4
