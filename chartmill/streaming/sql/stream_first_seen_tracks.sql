-- Each week's first entry per track in feed order.
SELECT snapshot_date, track_id, track_name, artist_name, album_name, genre, release_date, price,
       chart_market, feed_id, entry_pos
FROM chart_entries WHERE entry_pos < 50
QUALIFY row_number() OVER (PARTITION BY snapshot_date, track_id
                           ORDER BY market_order, feed_id, entry_pos) = 1
