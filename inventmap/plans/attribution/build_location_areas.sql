-- uses: locate_points
SELECT location_id, coalesce(list(geoid ORDER BY geoid) FILTER (geoid IS NOT NULL), []) AS geoids
FROM locations LEFT JOIN locate_points USING (location_id)
WHERE country = 'US' AND latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY 1
