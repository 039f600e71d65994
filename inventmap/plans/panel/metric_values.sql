-- Every panel row once for each metric.
-- uses: load_warehouse_metrics
SELECT class_code, grant_year, cbsa_geoid, cbsa_name,
    unnest(['patent_count', 'national_share', 'per_100k']) AS metric,
    unnest([patent_count, national_share, per_100k]) AS metric_value
FROM load_warehouse_metrics
