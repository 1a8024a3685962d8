-- The status of every chart document.
-- uses: feed_documents
WITH elements AS (SELECT feed_id, unnest(entry_list) AS entry FROM feed_documents),
faults AS (
    SELECT feed_id,
           bool_or(NOT (json_exists(entry, '/id/attributes/im:id')
                        AND json_exists(entry, '/im:name/label')
                        AND json_exists(entry, '/im:artist/label')
                        AND json_exists(entry, '/category/attributes/label'))) AS lacks_field,
           bool_or(NOT regexp_full_match(json_extract_string(entry, '/im:price/attributes/amount'),
                                         '( *[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)? *)?')) AS junk
    FROM elements GROUP BY feed_id
)
SELECT feed_id, chart_id, snapshot_date, chart_market,
       CASE WHEN NOT is_json THEN 'bad_json' WHEN entry_list IS NULL THEN 'no_entries'
            WHEN lacks_field THEN 'missing_field' WHEN junk THEN 'bad_price' ELSE 'valid'
       END AS status,
       len(entry_list)::INT AS entries
FROM feed_documents LEFT JOIN faults USING (feed_id)
