-- What became of each load's raw rows.
-- uses: stg_tracks, stg_artists
WITH loads AS (SELECT loaded_at FROM raw_tracks UNION SELECT loaded_at FROM raw_artists),
counted AS (
    SELECT loaded_at,
           (SELECT count(*) FROM raw_tracks r WHERE r.loaded_at = l.loaded_at) AS raw_track_rows,
           (SELECT count(*) FROM stg_tracks r WHERE r.loaded_at = l.loaded_at) AS fact_rows,
           (SELECT count(*) FROM raw_artists r WHERE r.loaded_at = l.loaded_at) AS raw_artist_rows,
           (SELECT count(artist_name) FROM raw_artists r WHERE r.loaded_at = l.loaded_at) AS named,
           (SELECT count(*) FROM stg_artists r WHERE r.loaded_at = l.loaded_at) AS staged_artists
    FROM loads l
)
SELECT loaded_at, raw_track_rows, raw_track_rows - fact_rows AS dropped_tracks, fact_rows,
       raw_artist_rows, raw_artist_rows - named AS dropped_artists, staged_artists,
       named - staged_artists AS superseded_artists
FROM counted
