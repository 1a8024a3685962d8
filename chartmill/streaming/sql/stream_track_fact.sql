-- The stream ends with the same fact as the batch job.
-- uses: fct_track_performance
SELECT * FROM fct_track_performance
