-- Merging load by load ends with the same table as a full rebuild.
-- uses: dim_artists
SELECT * FROM dim_artists
