-- uses: build_api_patents, locate_points
WITH newest AS (
    SELECT * FROM build_api_patents
    WHERE patent_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY patent_id ORDER BY pull_id DESC, page_no DESC, record_no DESC) = 1
), entries AS (
    SELECT patent_id, try_cast(left(patent_date, 4) AS INTEGER) AS grant_year,
        if(len([c FOR c IN cpc_subclasses IF starts_with(c, 'B64G')]) > 0, 'Space', 'Aviation') AS category,
        unnest(inventors) AS entry
    FROM newest
    WHERE regexp_matches(patent_date, '^20(1[6-9]|2[0-4])')
        AND len([c FOR c IN cpc_subclasses IF starts_with(c, 'B64')]) > 0
), towns AS (
    SELECT lower(trim(city, ' ')) AS town, lower(trim(state_code, ' ')) AS state, min(location_id) AS location_id
    FROM locations
    WHERE country = 'US' AND latitude IS NOT NULL AND longitude IS NOT NULL
    GROUP BY 1, 2
), weighted AS (
    SELECT *, 1 / count(*) OVER (PARTITION BY patent_id) AS weight
    FROM entries
    JOIN towns ON town = lower(trim(entry.inventor_city, ' ')) AND state = lower(trim(entry.inventor_state, ' '))
)
SELECT geoid AS cbsa_geoid, grant_year, category, sum(weight) AS patent_count
FROM weighted JOIN locate_points USING (location_id)
GROUP BY 1, 2, 3
