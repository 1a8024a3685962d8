-- Each chart's last document of each week.
-- uses: feed_validation
SELECT v.*
FROM feed_validation v JOIN chart_feeds f USING (feed_id)
QUALIFY row_number() OVER (
    PARTITION BY v.snapshot_date, v.chart_id ORDER BY f.fetched_at DESC, v.feed_id DESC) = 1
