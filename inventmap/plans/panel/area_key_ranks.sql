-- The rank of every area key in its class over all years.
SELECT class_code, cbsa_geoid,
    row_number() OVER (PARTITION BY class_code ORDER BY sum(patent_count) DESC, cbsa_geoid) AS key_rank
FROM area_panel
GROUP BY 1, 2
