SELECT class_code, grant_year,
    sum(pow(patent_count / total, 2)) AS hhi,
    sum(patent_count) FILTER (place <= 5) / max(total) * 100 AS top_five_share
FROM (
    SELECT *,
        sum(patent_count) OVER (PARTITION BY class_code, grant_year) AS total,
        row_number() OVER (PARTITION BY class_code, grant_year ORDER BY patent_count DESC) AS place
    FROM area_panel
)
WHERE total > 0
GROUP BY 1, 2
