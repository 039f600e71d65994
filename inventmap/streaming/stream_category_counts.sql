-- uses: latest_publications
SELECT grant_year, category, count(*) AS patents
FROM latest_publications
WHERE is_us_grant AND category <> 'Other' AND grant_year BETWEEN 1976 AND 2024
GROUP BY 1, 2
