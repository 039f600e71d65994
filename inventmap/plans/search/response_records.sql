-- Every record of every successful response that is valid JSON.
WITH bodies AS (
    SELECT *, if(json_valid(response_body), response_body, '{}') AS body FROM api_pages WHERE http_status = 200
), listed AS (
    SELECT *,
        from_json(
            json_extract(body, if(json_array_length(body, '$.patents') > 0, '$.patents', '$.results')),
            '[{"patent_id": "VARCHAR", "patent_date": "VARCHAR", "assignees": [{"assignee_organization": "VARCHAR"}],
               "inventors": [{"inventor_city": "VARCHAR", "inventor_state": "VARCHAR"}],
               "cpc_current": [{"cpc_subclass_id": "VARCHAR"}]}]'
        ) AS records
    FROM bodies
)
SELECT response_id, pull_id, page_no, fetched_at, place::INTEGER AS record_no, r.patent_id, r.patent_date,
    [a.assignee_organization FOR a IN r.assignees] AS assignees, r.inventors,
    [c.cpc_subclass_id FOR c IN r.cpc_current] AS cpc_subclasses,
    CASE
        WHEN len([c FOR c IN r.cpc_current IF starts_with(c.cpc_subclass_id, 'B64G')]) > 0 THEN 'Space'
        WHEN len([c FOR c IN r.cpc_current IF starts_with(c.cpc_subclass_id, 'B64')]) > 0 THEN 'Aviation'
        ELSE 'Other'
    END AS category
FROM (
    SELECT response_id, pull_id, page_no, fetched_at, unnest(records) AS r, generate_subscripts(records, 1) AS place
    FROM listed
)
