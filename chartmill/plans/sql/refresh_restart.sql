-- The artist table, built on the newest week's load in place of the given raw tables.
-- uses: loaded_tracks as raw_tracks, loaded_artists as raw_artists, dim_artists
SELECT * FROM dim_artists
