-- The distinct areas of each recent aerospace patent.
-- uses: placed_inventors
SELECT DISTINCT patent_id, cbsa_geoid, cbsa_name, grant_year, category FROM placed_inventors WHERE is_recent_aerospace
