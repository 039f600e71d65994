-- uses: latest_publications, flag_patents
WITH feed AS (
    SELECT split_part(publication_number, '-', 2) AS patent_id,
        CASE
            WHEN bool_or(category = 'Space') THEN 'Space'
            WHEN bool_or(category = 'Aviation') THEN 'Aviation'
            ELSE 'Other'
        END AS pooled
    FROM latest_publications
    WHERE is_us_grant AND len(string_split(publication_number, '-')) = 3
    GROUP BY 1
), coded AS (
    SELECT DISTINCT patent_id,
        CASE is_space WHEN true THEN 'Space' WHEN false THEN 'Aviation' ELSE 'Other' END AS listed
    FROM cpc_current LEFT JOIN flag_patents USING (patent_id)
)
SELECT coalesce(pooled, 'Absent') AS nested_category, coalesce(listed, 'Absent') AS flat_category, count(*) AS patents
FROM feed FULL JOIN coded USING (patent_id)
GROUP BY 1, 2
