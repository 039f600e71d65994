WITH spans AS (
    SELECT class_code, min(grant_year) AS start_year, max(grant_year) AS end_year FROM area_panel GROUP BY 1
), established AS (
    SELECT class_code, cbsa_geoid, cbsa_name, start_year, end_year,
        coalesce(sum(patent_count) FILTER (grant_year = start_year), 0) AS start_count,
        coalesce(sum(patent_count) FILTER (grant_year = end_year), 0) AS end_count
    FROM area_panel JOIN spans USING (class_code)
    WHERE cbsa_name IS NOT NULL AND start_year < end_year
    GROUP BY 1, 2, 3, 4, 5
    HAVING sum(patent_count) >= 30 AND bool_or(grant_year IN (start_year, end_year))
)
SELECT *,
    round_even((pow((end_count + 1) / (start_count + 1), 1 / (end_year - start_year)) * 100 - 100) * 10, 0) / 10 + 0.0
        AS cagr_pct,
    row_number() OVER (
        PARTITION BY class_code ORDER BY (end_count + 1) / (start_count + 1) DESC, cbsa_geoid, cbsa_name
    )::INTEGER AS growth_rank
FROM established
