-- uses: utility_patents, weighted_inventors, locate_points
SELECT p.grant_year, p.category, count(DISTINCT p.patent_id) AS patents, count(DISTINCT w.patent_id) AS located_patents,
    coalesce(sum(1 / team_rows) FILTER (areas > 0), 0) AS placed_weight,
    coalesce(sum(1 / team_rows) FILTER (areas IS NULL), 0) AS lost_weight,
    coalesce(sum((areas - 1) / team_rows), 0) AS extra_weight
FROM utility_patents p
LEFT JOIN weighted_inventors w ON w.patent_id = p.patent_id
LEFT JOIN (SELECT location_id, count(*) AS areas FROM locate_points GROUP BY 1) USING (location_id)
WHERE p.category IS NOT NULL AND p.grant_year >= 2016
GROUP BY 1, 2
