-- uses: coded_publications
SELECT grant_year, subclass, subclass_label, labels.category, count(*) AS patents
FROM coded_publications
JOIN (VALUES
    ('B64B', 'Lighter-than-air aircraft', 'Aviation'),
    ('B64C', 'Aeroplanes; helicopters', 'Aviation'),
    ('B64D', 'Equipment for aircraft', 'Aviation'),
    ('B64F', 'Ground or aircraft-carrier installations', 'Aviation'),
    ('B64U', 'Unmanned aerial vehicles', 'Aviation'),
    ('B64G', 'Cosmonautics; vehicles/equipment', 'Space')
) AS labels(subclass, subclass_label, category) ON list_contains([left(c.code, 4) FOR c IN cpc], subclass)
WHERE is_us_grant AND grant_year BETWEEN 1976 AND 2024
GROUP BY 1, 2, 3, 4
