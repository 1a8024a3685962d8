-- The entries of all valid documents.
-- uses: feed_documents, feed_validation
WITH elements AS (
    SELECT feed_id, chart_id, snapshot_date, chart_market, fetched_at,
           unnest(entry_list) AS entry, generate_subscripts(entry_list, 1) - 1 AS entry_pos
    FROM feed_documents
    WHERE feed_id IN (SELECT feed_id FROM feed_validation WHERE status = 'valid')
)
SELECT feed_id, chart_id, snapshot_date, chart_market, entry_pos,
       json_extract_string(entry, '/id/attributes/im:id') AS track_id,
       json_extract_string(entry, '/im:name/label') AS track_name,
       json_extract_string(entry, '/im:artist/label') AS artist_name,
       if(json_exists(entry, '/im:collection/im:name/label'),
          json_extract_string(entry, '/im:collection/im:name/label'), '') AS album_name,
       json_extract_string(entry, '/category/attributes/label') AS genre,
       if(json_exists(entry, '/im:releaseDate/label'),
          left(json_extract_string(entry, '/im:releaseDate/label'), 10), '') AS release_date,
       coalesce(try_cast(json_extract_string(entry, '/im:price/attributes/amount') AS DOUBLE), 0)
           AS price,
       fetched_at AS extracted_at
FROM elements
