-- The weekly fact with chart metrics, rebuilt in full from the newest fetch of each chart and week.
-- uses: entries_upsert
WITH placings AS (
    SELECT snapshot_date, chart_market, track_id,
           trim(first(track_name ORDER BY entry_pos, chart_id), ' ') AS track_name,
           trim(first(artist_name ORDER BY entry_pos, chart_id), ' ') AS artist_name,
           min(entry_pos) + 1 AS best_rank, count(DISTINCT chart_id) AS charts
    FROM entries_upsert
    WHERE track_id IS NOT NULL AND track_name IS NOT NULL AND artist_name IS NOT NULL
    GROUP BY snapshot_date, chart_market, track_id
)
SELECT now.*, before.best_rank AS previous_rank,
       min(now.best_rank) OVER so_far AS peak_rank, count(*) OVER so_far AS weeks_charted,
       count(DISTINCT now.track_id) OVER (PARTITION BY now.artist_name, now.chart_market)
           AS artist_tracks
FROM placings now LEFT JOIN placings before
    ON before.track_id = now.track_id AND before.chart_market = now.chart_market
    AND before.snapshot_date = now.snapshot_date - 7
WINDOW so_far AS (PARTITION BY now.track_id, now.chart_market ORDER BY now.snapshot_date)
