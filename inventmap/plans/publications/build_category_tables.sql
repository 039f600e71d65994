-- uses: classify_publications
SELECT grant_year, category, assignee, count(*) AS patents FROM classify_publications GROUP BY 1, 2, 3
