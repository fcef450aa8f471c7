-- uses: valid_readings
SELECT * FROM stream_store
UNION ALL BY NAME
SELECT * EXCLUDE (message_id, location_id, arrived_ts) FROM valid_readings
