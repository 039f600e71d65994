-- uses: flag_patents, locate_points
SELECT
    CASE
        WHEN p.patent_id IS NULL THEN 'no_patent'
        WHEN i.patent_id NOT IN (SELECT patent_id FROM flag_patents) THEN 'not_aerospace'
        WHEN p.country IS DISTINCT FROM 'US' OR patent_type IS DISTINCT FROM 'utility' THEN 'not_us_utility'
        WHEN NOT regexp_matches(coalesce(patent_date, ''), '^20(1[6-9]|2[0-4])') THEN 'out_of_range'
        WHEN l.location_id IS NULL THEN 'no_location'
        WHEN l.country IS DISTINCT FROM 'US' THEN 'not_us_location'
        WHEN latitude IS NULL OR longitude IS NULL THEN 'no_coordinates'
        WHEN l.location_id NOT IN (SELECT location_id FROM locate_points) THEN 'outside_areas'
        ELSE 'placed'
    END AS fate,
    count(*) AS inventor_rows,
    count(DISTINCT i.patent_id) AS patents
FROM patent_inventors i
LEFT JOIN patents p ON p.patent_id = i.patent_id
LEFT JOIN locations l ON l.location_id = i.location_id
GROUP BY 1
