-- uses: growth_table
SELECT * EXCLUDE (from_end),
    CASE WHEN from_end > 12 THEN 'top' WHEN growth_rank > 12 THEN 'bottom' ELSE 'both' END AS list_end
FROM (SELECT *, row_number() OVER (PARTITION BY class_code ORDER BY growth_rank DESC) AS from_end FROM growth_table)
WHERE growth_rank <= 12 OR from_end <= 12
