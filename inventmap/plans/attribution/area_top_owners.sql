-- uses: placed_inventors, coded_publications
WITH owners AS (
    SELECT split_part(publication_number, '-', 2) AS patent_id, first_owner AS assignee
    FROM coded_publications
    WHERE is_us_grant AND len(string_split(publication_number, '-')) = 3
    QUALIFY row_number() OVER (PARTITION BY patent_id ORDER BY loaded_at DESC, publication_number DESC) = 1
), counts AS (
    SELECT cbsa_geoid, category, assignee, round_even(round(fsum(1000 / team_rows), 7), 0) / 1000 AS patent_count
    FROM placed_inventors JOIN owners USING (patent_id)
    WHERE is_recent_aerospace AND assignee IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT cbsa_geoid, category,
    row_number() OVER (PARTITION BY cbsa_geoid, category ORDER BY patent_count DESC, assignee)::INTEGER AS owner_rank,
    assignee, patent_count
FROM counts
QUALIFY owner_rank <= 10
