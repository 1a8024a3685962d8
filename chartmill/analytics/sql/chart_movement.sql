-- Each rank against the chart's preceding week.
-- uses: chart_ranks
WITH numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY chart_id ORDER BY snapshot_date) AS edition,
           min(chart_rank) OVER stay AS peak_rank, count(*) OVER stay AS weeks_on_chart
    FROM chart_ranks
    WINDOW stay AS (PARTITION BY chart_id, track_id ORDER BY snapshot_date)
)
SELECT n.chart_id, n.snapshot_date, n.track_id, n.chart_rank, p.chart_rank AS previous_rank,
       CASE WHEN n.weeks_on_chart = 1 THEN 'new' WHEN p.chart_rank IS NULL THEN 're_entry'
            WHEN n.chart_rank < p.chart_rank THEN 'up' WHEN n.chart_rank > p.chart_rank THEN 'down'
            ELSE 'same' END AS movement,
       n.peak_rank, n.weeks_on_chart
FROM numbered n LEFT JOIN numbered p
  ON p.chart_id = n.chart_id AND p.track_id = n.track_id AND p.edition = n.edition - 1
