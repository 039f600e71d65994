-- uses: coded_publications
SELECT date_trunc('week', loaded_on)::DATE AS week_start, count(*) AS deliveries,
    count(*) FILTER (is_aerospace_grant) AS aerospace_grants,
    count(*) FILTER (is_aerospace_grant AND loaded_on - granted_on > 30) AS late_grants
FROM (
    SELECT DISTINCT publication_number, loaded_at, make_timestamp(epoch_us(loaded_at))::DATE AS loaded_on,
        is_us_grant AND category <> 'Other' AS is_aerospace_grant,
        if(grant_date >= 10000000, try_strptime(grant_date::VARCHAR, '%Y%m%d')::DATE, NULL) AS granted_on
    FROM coded_publications
)
GROUP BY 1
