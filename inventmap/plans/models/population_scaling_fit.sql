-- uses: area_year_sums, yearly_population
SELECT class_code, grant_year, count(*) AS areas,
    regr_intercept(ln(patent_count), ln(population)) AS intercept,
    regr_slope(ln(patent_count), ln(population)) AS elasticity,
    regr_r2(ln(patent_count), ln(population)) AS r_squared
FROM area_year_sums JOIN yearly_population USING (cbsa_geoid, grant_year)
WHERE patent_count > 0 AND population > 0
GROUP BY 1, 2
HAVING count(*) >= 5 AND count(DISTINCT patent_count) > 1 AND count(DISTINCT population) > 1
