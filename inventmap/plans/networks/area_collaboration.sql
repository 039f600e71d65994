-- uses: recent_patent_areas
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY category, cbsa_geoid) AS area_patents FROM recent_patent_areas
)
SELECT a.category, a.cbsa_geoid AS geoid_a, b.cbsa_geoid AS geoid_b, count(*) AS shared_patents,
    count(*) / (max(a.area_patents) + max(b.area_patents) - count(*)) AS jaccard
FROM members a JOIN members b ON a.patent_id = b.patent_id AND a.cbsa_geoid < b.cbsa_geoid
GROUP BY 1, 2, 3
