-- uses: national_trend, concentration_trend
WITH extent AS (
    SELECT class_code, count(*) AS panel_rows, count(DISTINCT cbsa_geoid) AS areas,
        list_sort(list(DISTINCT grant_year)) AS year_list,
        min(grant_year) AS first_year, max(grant_year) AS last_year, sum(patent_count) AS total_patents
    FROM area_panel
    GROUP BY 1
), peak AS (
    SELECT * FROM national_trend
    QUALIFY row_number() OVER (PARTITION BY class_code ORDER BY patent_count DESC, grant_year) = 1
)
SELECT e.*, p.grant_year AS peak_year, p.patent_count AS peak_patents, f.hhi AS hhi_first, l.hhi AS hhi_last,
    f.top_five_share AS top_five_first, l.top_five_share AS top_five_last
FROM extent e
JOIN peak p ON p.class_code = e.class_code
LEFT JOIN concentration_trend f ON f.class_code = e.class_code AND f.grant_year = e.first_year
LEFT JOIN concentration_trend l ON l.class_code = e.class_code AND l.grant_year = e.last_year
