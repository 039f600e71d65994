-- uses: top_areas_by_metric
SELECT area_rank, cbsa_geoid, cbsa_name, metric_value
FROM top_areas_by_metric
WHERE class_code = '244' AND grant_year = 2015 AND metric = 'patent_count'
