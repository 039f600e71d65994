-- uses: load_warehouse_metrics
SELECT class_code,
    row_number() OVER (
        PARTITION BY class_code ORDER BY per_100k DESC, cbsa_geoid, cbsa_name NULLS LAST, patent_count DESC
    )::INTEGER AS area_rank,
    cbsa_geoid, cbsa_name, patent_count, population, per_100k
FROM load_warehouse_metrics
WHERE grant_year = 2015 AND population > 250000
QUALIFY area_rank <= 8
