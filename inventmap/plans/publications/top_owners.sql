-- uses: owner_totals
SELECT category, row_number() OVER (PARTITION BY category ORDER BY patents DESC, assignee)::INTEGER AS owner_rank,
    assignee, patents
FROM owner_totals
QUALIFY owner_rank <= 10
