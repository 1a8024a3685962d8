-- The stream ends with the same artists as the staging view.
-- uses: stg_artists
SELECT * FROM stg_artists
