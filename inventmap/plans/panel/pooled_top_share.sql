WITH named AS (
    SELECT class_code,
        row_number() OVER (PARTITION BY class_code ORDER BY sum(patent_count) DESC, cbsa_name)::INTEGER AS area_rank,
        cbsa_name, sum(patent_count) AS total_patents
    FROM area_panel
    WHERE cbsa_name IS NOT NULL
    GROUP BY class_code, cbsa_name
), classes AS (
    SELECT class_code, nullif(sum(patent_count), 0) AS total FROM area_panel GROUP BY 1
)
SELECT named.*,
    round_even(sum(total_patents) OVER (PARTITION BY class_code) / total * 100 * 10, 0) / 10 AS top_ten_share
FROM named JOIN classes USING (class_code)
WHERE area_rank <= 10
