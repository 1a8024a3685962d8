-- The stream ends with the same entries as the batch job.
-- uses: feed_entries
SELECT * FROM feed_entries
