-- Late and redelivered fetches per week and market.
WITH fetches AS (
    SELECT snapshot_date, chart_market, min(loaded_at)::DATE - snapshot_date AS delay,
           count(*) > count(DISTINCT entry_pos) AS redelivered
    FROM chart_entries GROUP BY snapshot_date, chart_market, feed_id
)
SELECT snapshot_date, chart_market, count(*) AS fetches,
       count(*) FILTER (delay >= 7) AS late_fetches,
       count(*) FILTER (redelivered) AS redelivered_fetches, max(delay)::INT AS longest_delay_days
FROM fetches GROUP BY ALL
