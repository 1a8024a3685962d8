-- Each week's verdict, and what the raw tables hold after it.
-- uses: weekly_batches, feed_entries
WITH weeks AS (
    SELECT snapshot_date, count(*) AS documents,
           count(*) FILTER (status <> 'valid') AS invalid_documents
    FROM weekly_batches GROUP BY snapshot_date
),
served AS (
    SELECT *, if(invalid_documents > 0, 'refused', 'loaded') AS status,
           max(if(invalid_documents = 0, snapshot_date, NULL)) OVER (ORDER BY snapshot_date)
               AS serving_snapshot
    FROM weeks
),
sizes AS (
    SELECT snapshot_date AS serving_snapshot, count(DISTINCT [track_id]) AS tracks,
           count(DISTINCT [artist_name, chart_market]) AS artists
    FROM feed_entries
    WHERE entry_pos < 50 AND feed_id IN (SELECT feed_id FROM weekly_batches)
    GROUP BY snapshot_date
)
SELECT served.*, coalesce(tracks, 0) AS track_rows, coalesce(artists, 0) AS artist_rows
FROM served LEFT JOIN sizes USING (serving_snapshot)
