-- Staged track ids that repeat.
-- uses: stg_tracks
SELECT track_id, count(*) AS row_count, count(DISTINCT loaded_at) AS loads
FROM stg_tracks WHERE track_id IS NOT NULL
GROUP BY track_id HAVING count(*) > 1
