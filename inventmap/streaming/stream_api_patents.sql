-- uses: response_records
SELECT patent_id, response_id, patent_date, category, coalesce(len(inventors), 0)::INTEGER AS inventor_count,
    count(*) OVER (PARTITION BY patent_id) AS sightings
FROM response_records
WHERE patent_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY patent_id ORDER BY fetched_at DESC, response_id DESC, record_no DESC) = 1
