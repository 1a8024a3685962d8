-- Chart weeks whose last document is invalid, and due ones without a document or archived entries.
-- uses: feed_validation
WITH due AS (
    SELECT chart_id, snapshot_date, feed_url
    FROM chart_sources JOIN (SELECT DISTINCT snapshot_date FROM chart_feeds)
        ON snapshot_date >= listed_on
),
verdicts AS (
    SELECT v.chart_id, v.snapshot_date, last(status ORDER BY fetched_at, feed_id) AS status,
           last(feed_url ORDER BY fetched_at, feed_id) AS fetched_from, count(*) AS documents
    FROM feed_validation v JOIN chart_feeds USING (feed_id) GROUP BY ALL
)
SELECT chart_id, snapshot_date, coalesce(feed_url, fetched_from) AS feed_url,
       coalesce(status, 'not_fetched') AS reason, coalesce(documents, 0) AS attempts
FROM due FULL JOIN verdicts USING (chart_id, snapshot_date)
WHERE status <> 'valid' OR status IS NULL AND (chart_id, snapshot_date) NOT IN (
    SELECT (chart_id, snapshot_date) FROM chart_entries)
