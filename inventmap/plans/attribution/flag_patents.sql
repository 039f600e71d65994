SELECT patent_id, coalesce(bool_or(starts_with(group_id, 'B64G')), false) AS is_space
FROM cpc_current
GROUP BY 1
HAVING bool_or(subsection_id = 'B64')
