-- uses: recent_patent_areas
SELECT cbsa_geoid, cbsa_name, grant_year, category, count(*) AS patents FROM recent_patent_areas GROUP BY 1, 2, 3, 4
