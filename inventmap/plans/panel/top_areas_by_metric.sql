-- uses: metric_values
SELECT class_code, grant_year, metric,
    row_number() OVER (
        PARTITION BY class_code, grant_year, metric
        ORDER BY metric_value DESC NULLS LAST, cbsa_geoid, cbsa_name NULLS LAST
    )::INTEGER AS area_rank,
    cbsa_geoid, cbsa_name, metric_value
FROM metric_values
QUALIFY area_rank <= 15
