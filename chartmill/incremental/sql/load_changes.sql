-- Tracks whose set of contents differs between consecutive loads.
-- uses: stg_tracks
WITH steps AS (
    SELECT loaded_at, lag(loaded_at) OVER (ORDER BY loaded_at) AS previous_loaded_at
    FROM (SELECT DISTINCT loaded_at FROM raw_tracks)
    QUALIFY previous_loaded_at IS NOT NULL
),
contents AS (
    SELECT loaded_at AS load_time, track_id,
           list_sort(list(DISTINCT (track_name, artist_name, genre, chart_market, price))) AS content
    FROM stg_tracks WHERE track_id IS NOT NULL GROUP BY loaded_at, track_id
),
newer AS (SELECT * FROM steps JOIN contents ON load_time = loaded_at),
older AS (SELECT * FROM steps JOIN contents ON load_time = previous_loaded_at)
SELECT loaded_at, track_id, previous_loaded_at,
       CASE WHEN older.content IS NULL THEN 'added' WHEN newer.content IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind
FROM newer FULL JOIN older USING (loaded_at, previous_loaded_at, track_id)
WHERE newer.content IS DISTINCT FROM older.content
