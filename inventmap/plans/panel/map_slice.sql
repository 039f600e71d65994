-- uses: load_warehouse_metrics
SELECT class_code, cbsa_geoid, cbsa_name, grant_year, per_100k AS metric_value
FROM load_warehouse_metrics
WHERE grant_year = 2015 AND per_100k IS NOT NULL AND cbsa_geoid IN (SELECT geoid FROM area_boundaries)
