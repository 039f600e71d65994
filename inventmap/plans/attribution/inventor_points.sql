-- uses: weighted_inventors
SELECT patent_id, inventor_id, grant_year, category, latitude, longitude, 1 / team_rows AS weight
FROM weighted_inventors
WHERE is_recent_aerospace
