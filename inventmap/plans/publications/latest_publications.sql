-- The latest version of each publication.
-- uses: coded_publications
SELECT * FROM coded_publications
QUALIFY row_number() OVER (PARTITION BY publication_number ORDER BY loaded_at DESC) = 1
