-- Each archived entry once.
SELECT DISTINCT feed_id, chart_id, snapshot_date, chart_market, entry_pos, track_id, track_name,
       artist_name, album_name, genre, release_date, price, extracted_at
FROM chart_entries
