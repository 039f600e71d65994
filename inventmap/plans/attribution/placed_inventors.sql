-- The weighted inventor rows, once for each area that contains them.
-- uses: weighted_inventors, locate_points
SELECT weighted_inventors.*, geoid AS cbsa_geoid, area_name AS cbsa_name
FROM weighted_inventors JOIN locate_points USING (location_id)
