-- Per week and market, the ranks of tracks before and after a price cut, and those of their peers.
WITH placings AS (
    SELECT * FROM chart_entries WHERE track_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY track_id, chart_id, snapshot_date ORDER BY entry_pos, feed_id) = 1
),
moves AS (
    SELECT b.snapshot_date, b.chart_market, a.entry_pos + 1 AS earlier, b.entry_pos + 1 AS later,
           a.price AS old_price, b.price
    FROM placings a JOIN placings b USING (track_id, chart_id)
    WHERE b.snapshot_date = a.snapshot_date + 7 AND a.price > 0 AND b.price > 0
),
peers AS (
    SELECT snapshot_date, chart_market, earlier, avg(later) AS expected
    FROM moves WHERE price = old_price GROUP BY ALL
)
SELECT snapshot_date, chart_market, count(*) AS cuts, count(expected) AS matched_cuts,
       avg(earlier) FILTER (expected IS NOT NULL) AS rank_before,
       avg(later) FILTER (expected IS NOT NULL) AS rank_after, avg(expected) AS expected_rank
FROM moves LEFT JOIN peers USING (snapshot_date, chart_market, earlier)
WHERE price < old_price
GROUP BY ALL
