-- uses: coded_publications
SELECT publication_number, grant_year, category, coalesce(first_owner, '(unassigned)') AS assignee,
    list_sort(list_distinct([c.code FOR c IN cpc IF starts_with(c.code, 'B64')])) AS aerospace_codes
FROM coded_publications
WHERE is_us_grant AND category <> 'Other' AND grant_year BETWEEN 1976 AND 2024
