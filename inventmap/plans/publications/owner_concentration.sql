-- uses: build_category_tables
SELECT grant_year, category, sum(held)::BIGINT AS patents, count(*) AS owners, sum(pow(held / total, 2)) AS hhi,
    sum(held) FILTER (place <= 5) / sum(held) * 100 AS top_five_share, arg_min(assignee, place) AS top_assignee
FROM (
    SELECT grant_year, category, assignee, patents AS held,
        sum(patents) OVER (PARTITION BY grant_year, category) AS total,
        row_number() OVER (PARTITION BY grant_year, category ORDER BY patents DESC, assignee) AS place
    FROM build_category_tables
    WHERE assignee <> '(unassigned)'
)
GROUP BY 1, 2
