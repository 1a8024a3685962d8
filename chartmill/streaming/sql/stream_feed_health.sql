-- The documents that landed per day and market.
-- uses: feed_validation
SELECT landed_at::DATE AS landed_on, chart_market, count(*) AS documents,
       count(*) FILTER (status <> 'valid') AS invalid_documents,
       count(*) FILTER (status = 'valid' AND v.entries = 0) AS empty_documents,
       count(*) FILTER (landed_at::DATE - v.snapshot_date >= 7) AS late_documents,
       coalesce(sum(v.entries) FILTER (status = 'valid'), 0)::BIGINT AS entries
FROM feed_validation v JOIN chart_feeds USING (feed_id) GROUP BY ALL
