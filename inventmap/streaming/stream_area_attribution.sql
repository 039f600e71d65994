-- uses: placed_inventors
SELECT cbsa_geoid, grant_year, count(*) AS inventor_rows, sum(1 / team_rows) AS patent_count
FROM placed_inventors
WHERE is_recent_aerospace
GROUP BY 1, 2
