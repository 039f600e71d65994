-- uses: build_recent_area_tables, recent_area_totals
SELECT *, row_number() OVER (PARTITION BY category, grant_year ORDER BY patent_count DESC, cbsa_geoid)::INTEGER
    AS area_rank
FROM (
    SELECT category, grant_year, cbsa_geoid, cbsa_name, patent_count FROM build_recent_area_tables
    UNION ALL
    SELECT 'Aviation + Space', grant_year, cbsa_geoid, cbsa_name, patent_count FROM recent_area_totals
)
