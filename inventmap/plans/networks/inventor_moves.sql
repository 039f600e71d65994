-- uses: placed_inventors
WITH homes AS (
    SELECT inventor_id, grant_year, cbsa_geoid
    FROM placed_inventors
    WHERE inventor_id IS NOT NULL
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY inventor_id, grant_year ORDER BY count(*) DESC, cbsa_geoid) = 1
)
SELECT earlier.cbsa_geoid AS from_geoid, later.cbsa_geoid AS to_geoid, count(*) AS moves,
    count(DISTINCT later.inventor_id) AS inventors
FROM homes later
ASOF JOIN homes earlier ON later.inventor_id = earlier.inventor_id AND later.grant_year > earlier.grant_year
WHERE earlier.cbsa_geoid <> later.cbsa_geoid
GROUP BY 1, 2
