SELECT class_code, first(live_url ORDER BY asked_at DESC, lookup_id DESC) AS live_url, max(asked_at) AS last_asked_at,
    count(*) AS lookups, coalesce(max(fetches), 0) AS failed_fetches
FROM archive_lookups
LEFT JOIN (SELECT class_code, count(*) AS fetches FROM report_pages GROUP BY 1) USING (class_code)
WHERE class_code NOT IN (SELECT class_code FROM report_pages WHERE http_status = 200 AND html ILIKE '%<table%')
GROUP BY 1
