-- uses: placed_inventors
SELECT cbsa_geoid, grant_year, subsection_id, sum(1 / team_rows) AS patent_count, count(DISTINCT patent_id) AS patents
FROM placed_inventors
JOIN (SELECT DISTINCT patent_id, subsection_id FROM cpc_current WHERE subsection_id IS NOT NULL) USING (patent_id)
GROUP BY 1, 2, 3
