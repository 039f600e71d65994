-- uses: yearly_population
SELECT class_code, cbsa_geoid, cbsa_name, grant_year, patent_count,
    round_even(patent_count / nullif(sum(patent_count) OVER (PARTITION BY class_code, grant_year), 0) * 100 * 1000, 0)
        / 1000 AS national_share,
    population,
    round_even(patent_count / nullif(population, 0) * 100000 * 1000, 0) / 1000 AS per_100k
FROM area_panel LEFT JOIN yearly_population USING (cbsa_geoid, grant_year)
