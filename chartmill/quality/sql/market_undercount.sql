-- Tracks charted in and credited to each market.
WITH taken AS (
    SELECT *, first_value(chart_market) OVER (
        PARTITION BY snapshot_date, track_id ORDER BY market_order, feed_id, entry_pos) AS kept_for
    FROM chart_entries WHERE entry_pos < 50 AND track_id IS NOT NULL
)
SELECT snapshot_date, chart_market, count(DISTINCT track_id) AS charted_tracks,
       count(DISTINCT track_id) FILTER (kept_for = chart_market) AS kept_tracks,
       1 - kept_tracks / charted_tracks AS lost_share
FROM taken GROUP BY snapshot_date, chart_market
