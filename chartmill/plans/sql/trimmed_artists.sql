-- Named raw artists, trimmed.
SELECT trim(artist_name, ' ') AS artist_name, trim(genre, ' ') AS genre, chart_market,
       extracted_at::TIMESTAMP AS extracted_at, loaded_at
FROM raw_artists
WHERE artist_name IS NOT NULL
