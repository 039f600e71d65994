-- uses: area_year_sums
SELECT class_code, csafp, grant_year, count(*) AS areas, sum(s.patent_count) AS patent_count,
    first(cbsa_geoid ORDER BY s.patent_count DESC, cbsa_geoid) AS largest_geoid,
    max(s.patent_count) / nullif(sum(s.patent_count), 0) AS largest_share
FROM area_year_sums s JOIN area_boundaries ON geoid = cbsa_geoid
WHERE csafp IS NOT NULL
GROUP BY 1, 2, 3
