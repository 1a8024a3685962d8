-- One fact row per week, market and track.
-- uses: entry_facts
WITH taken AS (
    SELECT *,
           row_number() OVER (PARTITION BY snapshot_date, chart_market, track_id
                              ORDER BY feed_id, entry_pos) AS turn,
           first_value(genre) OVER (PARTITION BY snapshot_date, chart_market, trim(artist_name, ' ')
                                    ORDER BY feed_id, entry_pos) AS first_genre
    FROM entry_facts WHERE entry_pos < 50
)
SELECT snapshot_date, track_id, trim(track_name, ' ') AS track_name,
       trim(artist_name, ' ') AS artist_name, trim(album_name, ' ') AS album_name, chart_market,
       trim(genre, ' ') AS track_genre, trim(first_genre, ' ') AS artist_genre, price,
       CASE WHEN price = 0 THEN 'free' WHEN price < 1.29 THEN 'standard' ELSE 'premium' END
           AS price_tier,
       left(release_date, 10) AS release_date, extracted_at AS chart_date, days_since_release,
       release_category, loaded_at
FROM taken WHERE turn = 1 AND track_name IS NOT NULL AND artist_name IS NOT NULL
