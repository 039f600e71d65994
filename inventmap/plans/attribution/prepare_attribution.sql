-- Prepared tables change no count.
-- uses: build_recent_area_tables
SELECT * FROM build_recent_area_tables
