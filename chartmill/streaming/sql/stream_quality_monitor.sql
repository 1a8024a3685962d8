-- Raw tracks per load and first failed check.
SELECT loaded_at,
       CASE WHEN track_id IS NULL THEN 'null_track_id'
            WHEN track_name IS NULL THEN 'null_track_name'
            WHEN artist_name IS NULL THEN 'null_artist_name'
            WHEN chart_market IS NULL THEN 'null_chart_market'
            WHEN chart_market NOT IN ('us', 'gb') THEN 'bad_chart_market' ELSE 'ok' END AS verdict,
       count(*) AS row_count
FROM raw_tracks GROUP BY ALL
