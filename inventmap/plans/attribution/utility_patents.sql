-- The domestic utility patents of 1976 to 2024. The category is null outside aerospace.
-- uses: flag_patents
SELECT patent_id, try_cast(regexp_extract(patent_date, '^[0-9]{4}') AS INTEGER) AS grant_year,
    CASE is_space WHEN true THEN 'Space' WHEN false THEN 'Aviation' END AS category
FROM patents LEFT JOIN flag_patents USING (patent_id)
WHERE country = 'US' AND patent_type = 'utility' AND grant_year BETWEEN 1976 AND 2024
