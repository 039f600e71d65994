-- uses: response_records
SELECT response_id, record_no, patent_id, patent_date, assignees, inventors, cpc_subclasses
FROM response_records
WHERE patent_date BETWEEN '2016-01-01' AND '2024-12-31' AND category <> 'Other'
