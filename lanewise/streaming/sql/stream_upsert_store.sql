-- uses: valid_readings
SELECT *, NULL::BIGINT AS message_id
FROM stream_store ANTI JOIN valid_readings USING (reading_ts, traffic_volume)
UNION ALL BY NAME
(SELECT DISTINCT ON (reading_ts, traffic_volume) * EXCLUDE (location_id, arrived_ts)
 FROM valid_readings
 ORDER BY arrived_ts DESC, message_id DESC)
