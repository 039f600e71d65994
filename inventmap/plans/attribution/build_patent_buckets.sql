-- uses: utility_patents
SELECT patent_id, grant_year, category, count(*) AS inventor_rows
FROM patent_inventors JOIN utility_patents USING (patent_id)
WHERE category IS NOT NULL
GROUP BY 1, 2, 3
