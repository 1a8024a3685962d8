-- Every chart document with its market and, if it has one, its entry array.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM chart_feeds
)
SELECT feed_id, chart_id, snapshot_date, split_part(feed_url, '/', 4) AS chart_market,
       fetched_at, landed_at,
       coalesce(json_type(document) = 'OBJECT', false) AS is_json,
       CASE WHEN json_type(document, '/feed/entry') = 'ARRAY'
            THEN json_extract(document, '$.feed.entry[*]') END AS entry_list
FROM parsed
