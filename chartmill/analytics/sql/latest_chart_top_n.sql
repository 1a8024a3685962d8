-- The first 50 places of each chart's last fetch in the newest week.
WITH last_fetch AS (
    SELECT DISTINCT * FROM chart_entries
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM chart_entries)
    QUALIFY feed_id = first_value(feed_id) OVER (
        PARTITION BY chart_id ORDER BY extracted_at DESC, feed_id DESC)
)
SELECT chart_id, row_number() OVER (PARTITION BY chart_id ORDER BY entry_pos)::INT AS chart_rank,
       snapshot_date, chart_market, feed_id, track_id, track_name, artist_name, album_name, genre,
       release_date, price
FROM last_fetch
QUALIFY chart_rank <= 50
