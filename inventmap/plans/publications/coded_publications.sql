-- Every row of the feed with its year, its category (also 'Other') and its first owner, which may be null.
SELECT *,
    left(grant_date::VARCHAR, 4)::INTEGER AS grant_year,
    coalesce(country_code = 'US' AND grant_date > 0, false) AS is_us_grant,
    CASE
        WHEN len([c FOR c IN cpc IF starts_with(c.code, 'B64G')]) > 0 THEN 'Space'
        WHEN len([c FOR c IN cpc IF starts_with(c.code, 'B64')]) > 0 THEN 'Aviation'
        ELSE 'Other'
    END AS category,
    nullif(list_sort([a.name FOR a IN assignee_harmonized], 'ASC', 'NULLS FIRST')[1], '') AS first_owner
FROM publications
