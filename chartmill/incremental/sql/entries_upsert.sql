-- The newest fetch of each chart and week, from the archive or the documents.
-- uses: feed_validation, feed_entries
WITH fetches AS (
    SELECT chart_id, snapshot_date, feed_id, extracted_at, false AS is_document FROM chart_entries
    UNION
    SELECT chart_id, snapshot_date, feed_id, fetched_at, true FROM chart_feeds
    WHERE feed_id IN (SELECT feed_id FROM feed_validation WHERE status = 'valid')
),
winners AS (
    SELECT * FROM fetches
    QUALIFY row_number() OVER (PARTITION BY chart_id, snapshot_date
                               ORDER BY extracted_at DESC, feed_id DESC, is_document DESC) = 1
),
candidates AS (
    SELECT *, true AS is_document FROM feed_entries
    UNION BY NAME
    SELECT * EXCLUDE (market_order, loaded_at), false AS is_document FROM chart_entries
)
SELECT * EXCLUDE (is_document)
FROM candidates SEMI JOIN winners USING (chart_id, snapshot_date, feed_id, is_document)
