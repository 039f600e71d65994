WITH sources AS (
    SELECT DISTINCT class_code, live_url,
        if(contains(live_url, '://'), substr(live_url, strpos(live_url, '://') + 3), live_url) AS short,
        if(starts_with(short, 'www.'), substr(short, 5), short) AS shortest
    FROM archive_lookups
), spellings AS (
    SELECT class_code, live_url, unnest([live_url, short, shortest, 'https://' || shortest]) AS asked_url,
        unnest([1, 2, 3, 4]) AS attempt
    FROM sources
), answers AS (
    SELECT *,
        from_json(
            json_extract(if(json_valid(response_body), response_body, '{}'), '$.archived_snapshots.closest'),
            '{"available": "BOOLEAN", "timestamp": "VARCHAR", "url": "VARCHAR"}'
        ) AS closest
    FROM archive_lookups
    QUALIFY row_number() OVER (PARTITION BY class_code, live_url, asked_url ORDER BY asked_at DESC, lookup_id DESC) = 1
), captures AS (
    SELECT class_code, live_url,
        arg_min(
            regexp_replace(
                closest.url, '/web/' || closest.timestamp || '/', '/web/' || closest.timestamp || 'id_/', 'l'
            ),
            attempt
        ) AS capture_url
    FROM spellings JOIN answers USING (class_code, live_url, asked_url)
    WHERE http_status = 200 AND closest.available AND closest.timestamp IS NOT NULL AND closest.url IS NOT NULL
    GROUP BY 1, 2
), fetched AS (
    SELECT capture_url, page_id, http_status, html
    FROM report_pages
    QUALIFY row_number() OVER (PARTITION BY capture_url ORDER BY fetched_at DESC, page_id DESC) = 1
)
SELECT class_code, live_url, capture_url, page_id,
    CASE
        WHEN capture_url IS NULL THEN 'no_snapshot'
        WHEN http_status IS DISTINCT FROM 200 THEN 'fetch_failed'
        WHEN html ILIKE '%<table%' THEN 'saved'
        ELSE 'no_table'
    END AS outcome
FROM sources LEFT JOIN captures USING (class_code, live_url) LEFT JOIN fetched USING (capture_url)
