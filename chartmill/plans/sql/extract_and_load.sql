-- Both raw tables after the newest week has been loaded.
-- uses: weekly_batches, feed_entries
WITH batch AS (
    SELECT * FROM weekly_batches WHERE snapshot_date = (SELECT max(snapshot_date) FROM chart_feeds)
),
taken AS (
    SELECT * REPLACE (strftime(extracted_at, '%Y-%m-%dT%H:%M:%S.%f') AS extracted_at),
           TIMESTAMP '2026-04-20' AS loaded_at,
           row_number() OVER (ORDER BY chart_market <> 'us', chart_market <> 'gb', chart_market,
                                       chart_id, entry_pos) AS turn
    FROM feed_entries
    WHERE entry_pos < 50 AND feed_id IN (SELECT feed_id FROM batch)
      AND NOT EXISTS (SELECT 1 FROM batch WHERE status <> 'valid')
)
SELECT 'raw_tracks' AS table_name, track_id, track_name, artist_name, album_name, genre,
       release_date, price, chart_market, extracted_at, loaded_at
FROM taken QUALIFY turn = min(turn) OVER (PARTITION BY track_id)
UNION ALL
SELECT 'raw_artists', NULL, NULL, artist_name, NULL, genre, NULL, NULL, chart_market, extracted_at,
       loaded_at
FROM taken QUALIFY turn = min(turn) OVER (PARTITION BY artist_name, chart_market)
