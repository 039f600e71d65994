SELECT class_code,
    count(*) AS panel_rows,
    count(*) FILTER (bad_year) AS bad_year_rows,
    count(*) FILTER (unnamed) AS unnamed_rows,
    count(*) FILTER (bad_year OR unnamed) AS rejected_rows,
    count(*) - count(DISTINCT (cbsa_geoid, grant_year)) AS repeated_rows,
    count(*) FILTER (unmapped) AS unmapped_rows,
    16 * count(DISTINCT cbsa_geoid) - count(DISTINCT (cbsa_geoid, grant_year)) FILTER (NOT bad_year) AS missing_cells,
    NOT bool_or(bad_year OR unnamed) AS passed
FROM (
    SELECT *, grant_year NOT BETWEEN 2000 AND 2015 AS bad_year,
        replace(coalesce(cbsa_name, ''), ' ', '') = '' AS unnamed,
        cbsa_geoid NOT IN (SELECT geoid FROM area_boundaries) AS unmapped
    FROM area_panel
)
GROUP BY 1
