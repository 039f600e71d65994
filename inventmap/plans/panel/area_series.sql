SELECT class_code, cbsa_geoid,
    coalesce(first(cbsa_name ORDER BY grant_year, cbsa_name) FILTER (cbsa_name IS NOT NULL), cbsa_geoid) AS title,
    list(grant_year ORDER BY grant_year, patent_count) AS year_list,
    list(patent_count ORDER BY grant_year, patent_count) AS count_list
FROM area_panel
GROUP BY 1, 2
