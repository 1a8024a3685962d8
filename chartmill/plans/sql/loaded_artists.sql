-- The raw artists of the newest week's load.
-- uses: extract_and_load
SELECT * FROM extract_and_load WHERE table_name = 'raw_artists'
