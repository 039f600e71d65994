-- The inner rounding clears floating-point noise, so that an exact half is seen as one.
-- uses: placed_inventors
SELECT cbsa_geoid, cbsa_name, grant_year, category,
    round_even(round(fsum(1000 / team_rows), 7), 0) / 1000 AS patent_count
FROM placed_inventors
WHERE is_recent_aerospace
GROUP BY 1, 2, 3, 4
