-- uses: placed_inventors
WITH by_category AS (
    SELECT cbsa_geoid, grant_year, round_even(round(fsum(1000 / team_rows), 7), 0) / 1000 AS patents
    FROM placed_inventors WHERE category IS NOT NULL GROUP BY cbsa_geoid, grant_year, category
), both_sides AS (
    SELECT grant_year, coalesce(of_class, 0) AS x, coalesce(of_records, 0) AS y
    FROM (SELECT cbsa_geoid, grant_year, sum(patent_count) AS of_class
          FROM area_panel WHERE class_code = '244' GROUP BY ALL)
    FULL JOIN (SELECT cbsa_geoid, grant_year, round(sum(patents), 3) AS of_records FROM by_category GROUP BY ALL)
        USING (cbsa_geoid, grant_year)
    WHERE x > 0 OR y > 0
), ranked AS (
    SELECT *,
        x / nullif(sum(x) OVER (PARTITION BY grant_year), 0)
            - y / nullif(sum(y) OVER (PARTITION BY grant_year), 0) AS gap,
        (rank() OVER by_x + count(*) OVER by_x) / 2 AS x_rank,
        (rank() OVER by_y + count(*) OVER by_y) / 2 AS y_rank
    FROM both_sides
    WINDOW by_x AS (PARTITION BY grant_year ORDER BY round(x, 6)),
        by_y AS (PARTITION BY grant_year ORDER BY round(y, 6))
)
SELECT grant_year, sum(x) AS class_patents, sum(y) AS record_patents, sum(y) / sum(x) AS level_ratio,
    count(*) AS areas, count(*) FILTER (x > 0 AND y > 0) AS shared_areas, round(sum(abs(gap)) / 2, 9) AS share_gap,
    round(nullif(corr(x_rank, y_rank), 'NaN'), 9) AS rank_correlation
FROM ranked
GROUP BY 1
HAVING sum(x) > 0 AND sum(y) > 0
