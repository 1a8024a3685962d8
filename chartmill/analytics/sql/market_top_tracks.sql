-- Each market's weekly top 50 over all its charts.
WITH ranks AS (
    SELECT snapshot_date, chart_market, chart_id, track_id, min(entry_pos) + 1 AS chart_rank
    FROM chart_entries WHERE track_id IS NOT NULL GROUP BY ALL
)
SELECT snapshot_date, chart_market,
       row_number() OVER (PARTITION BY snapshot_date, chart_market
                          ORDER BY count(*) DESC, sum(chart_rank), track_id)::INT AS place,
       track_id, count(*) AS charts, avg(chart_rank) AS mean_rank
FROM ranks GROUP BY snapshot_date, chart_market, track_id
QUALIFY place <= 50
