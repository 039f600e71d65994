-- uses: latest_publications
SELECT publication_number, country_code, grant_date, cpc, assignee_harmonized, loaded_at, first_loaded_at, version_count
FROM latest_publications
JOIN (
    SELECT publication_number, min(loaded_at) AS first_loaded_at, count(DISTINCT loaded_at) AS version_count
    FROM publications
    GROUP BY 1
) USING (publication_number)
