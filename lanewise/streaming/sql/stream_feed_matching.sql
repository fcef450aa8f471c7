-- uses: valid_readings, legacy_readings
SELECT DISTINCT ON (legacy.message_id)
       legacy.message_id AS legacy_message_id, legacy.location_id, legacy.reading_ts AS legacy_ts,
       legacy.speed_kmh AS legacy_speed_kmh, sensor.message_id AS sensor_message_id,
       sensor.reading_ts AS sensor_ts, sensor.traffic_speed AS sensor_speed
FROM legacy_readings legacy
LEFT JOIN valid_readings sensor
  ON sensor.location_id = legacy.location_id
 AND sensor.reading_ts BETWEEN legacy.reading_ts - INTERVAL 60 SECOND
                           AND legacy.reading_ts + INTERVAL 60 SECOND
WHERE legacy.location_id IS NOT NULL AND legacy.reading_ts IS NOT NULL
ORDER BY abs(epoch_us(sensor.reading_ts) - epoch_us(legacy.reading_ts)), sensor.message_id
