-- Songs by transitive closure over shared signatures.
WITH signed AS (
    SELECT DISTINCT track_id, nullif(lower(trim(track_name, ' ')), '') AS title,
           nullif(lower(trim(artist_name, ' ')), '') AS artist
    FROM raw_tracks WHERE track_id IS NOT NULL
),
links AS (SELECT a.track_id AS src, b.track_id AS dst FROM signed a JOIN signed b USING (title, artist)),
closure AS (
    WITH RECURSIVE reach (src, dst) AS (
        SELECT track_id, track_id FROM signed
        UNION
        SELECT r.src, l.dst FROM reach r JOIN links l ON l.src = r.dst
    )
    SELECT * FROM reach
)
SELECT src AS track_id, min(dst) AS song_id, count(*) AS cluster_size FROM closure GROUP BY src
