-- However the bulletins arrive, the stream ends with the table of the batch job.
-- uses: hourly_summary
SELECT * FROM hourly_summary
