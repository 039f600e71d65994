-- uses: area_year_sums
WITH leaders AS (
    SELECT class_code, grant_year, first(cbsa_geoid ORDER BY patent_count DESC, cbsa_geoid) AS leader_geoid,
        max(patent_count) AS leader_count
    FROM area_year_sums
    GROUP BY 1, 2
    HAVING sum(patent_count) > 0
), successions AS (
    SELECT class_code, grant_year, lag(grant_year) OVER in_time AS previous_year, leader_geoid,
        lag(leader_geoid) OVER in_time AS previous_geoid, leader_count
    FROM leaders
    WINDOW in_time AS (PARTITION BY class_code ORDER BY grant_year)
)
SELECT s.*, coalesce(o.patent_count, 0) AS overtaken_count
FROM successions s
LEFT JOIN area_year_sums o
    ON o.class_code = s.class_code AND o.grant_year = s.grant_year AND o.cbsa_geoid = s.previous_geoid
WHERE leader_geoid <> previous_geoid
