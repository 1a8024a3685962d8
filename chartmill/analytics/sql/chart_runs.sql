-- Unbroken runs: within one, the date minus a week per row so far is constant.
WITH weeks AS (
    SELECT track_id, chart_market, snapshot_date, min(entry_pos) + 1 AS best,
           snapshot_date - 7 * row_number() OVER (
               PARTITION BY track_id, chart_market ORDER BY snapshot_date)::INT AS run
    FROM chart_entries WHERE track_id IS NOT NULL GROUP BY track_id, chart_market, snapshot_date
)
SELECT track_id, chart_market, min(snapshot_date) AS first_week, max(snapshot_date) AS last_week,
       count(*) AS weeks, min(best) AS best_rank,
       max(snapshot_date) = (SELECT max(snapshot_date) FROM chart_entries) AS is_open
FROM weeks GROUP BY track_id, chart_market, run
