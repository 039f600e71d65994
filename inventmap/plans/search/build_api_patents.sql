-- A page is read if every page before it is there and full.
-- uses: response_records
WITH newest AS (
    SELECT response_id, pull_id, page_no, coalesce(records, 0) AS records
    FROM api_pages
    LEFT JOIN (SELECT response_id, count(*) AS records FROM response_records GROUP BY 1) USING (response_id)
    WHERE page_no >= 1
    QUALIFY row_number() OVER (PARTITION BY pull_id, page_no ORDER BY fetched_at DESC, response_id DESC) = 1
), reached AS (
    SELECT response_id
    FROM newest n
    WHERE page_no - 1 = (
        SELECT count(*) FROM newest e WHERE e.pull_id = n.pull_id AND e.page_no < n.page_no AND e.records >= 100
    )
)
SELECT pull_id, page_no, record_no, patent_id, patent_date, assignees, inventors, cpc_subclasses
FROM response_records JOIN reached USING (response_id)
