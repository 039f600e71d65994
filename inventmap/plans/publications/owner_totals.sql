-- uses: classify_publications
SELECT category, assignee, count(*) AS patents
FROM classify_publications
WHERE assignee <> '(unassigned)'
GROUP BY 1, 2
