-- The largest estimate of each area and year, with that of 2010 standing for the years before it.
SELECT
    CASE WHEN length(cbsa) < 5 THEN lpad(cbsa, 5, '0') ELSE cbsa END AS cbsa_geoid,
    y::INTEGER AS grant_year,
    max(CASE y
        WHEN 2011 THEN popestimate2011 WHEN 2012 THEN popestimate2012 WHEN 2013 THEN popestimate2013
        WHEN 2014 THEN popestimate2014 WHEN 2015 THEN popestimate2015 ELSE popestimate2010
    END) AS population
FROM population_estimates, range(1976, 2016) AS years(y)
WHERE cbsa IS NOT NULL AND stcou IS NULL AND contains(lsad, 'Statistical Area')
GROUP BY 1, 2
