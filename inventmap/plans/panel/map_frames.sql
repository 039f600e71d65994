-- uses: metric_values
SELECT class_code, metric, grant_year,
    list(cbsa_geoid ORDER BY cbsa_geoid, metric_value) AS geoids,
    list(metric_value ORDER BY cbsa_geoid, metric_value) AS metric_values
FROM metric_values
WHERE metric_value IS NOT NULL AND cbsa_geoid IN (SELECT geoid FROM area_boundaries)
GROUP BY 1, 2, 3
