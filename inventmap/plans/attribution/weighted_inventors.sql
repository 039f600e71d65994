-- The domestic, located inventor rows of the utility patents, with the number of such rows in their patent.
-- uses: utility_patents
SELECT patent_id, inventor_id, location_id, grant_year, category, latitude, longitude,
    category IS NOT NULL AND grant_year >= 2016 AS is_recent_aerospace,
    count(*) OVER (PARTITION BY patent_id) AS team_rows
FROM patent_inventors JOIN utility_patents USING (patent_id) JOIN locations USING (location_id)
WHERE country = 'US' AND latitude IS NOT NULL AND longitude IS NOT NULL
