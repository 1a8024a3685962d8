-- The tracks that each pair of markets shares in each week.
WITH sets AS (
    SELECT snapshot_date, chart_market, list(DISTINCT track_id) AS ids
    FROM chart_entries WHERE track_id IS NOT NULL GROUP BY ALL
)
SELECT snapshot_date, a.chart_market AS market_a, b.chart_market AS market_b,
       len(list_intersect(a.ids, b.ids)) AS shared_tracks,
       len(a.ids) - shared_tracks AS only_a, len(b.ids) - shared_tracks AS only_b,
       shared_tracks / (shared_tracks + only_a + only_b) AS jaccard
FROM sets a JOIN sets b USING (snapshot_date)
WHERE a.chart_market < b.chart_market
