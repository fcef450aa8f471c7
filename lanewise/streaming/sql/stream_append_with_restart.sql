-- uses: stream_store_append
-- A stop and a restart leave no trace in the table.
SELECT * FROM stream_store_append
