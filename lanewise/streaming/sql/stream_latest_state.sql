-- uses: valid_readings
SELECT DISTINCT ON (location_id)
       location_id, message_id, reading_ts,
       traffic_volume, traffic_speed, traffic_density, travel_time,
       delay_reduction, emission_levels, queue_length_reduction,
       traffic_speed < 5 AS is_congested, count(*) OVER (PARTITION BY location_id) AS readings
FROM valid_readings
WHERE location_id IS NOT NULL
ORDER BY reading_ts DESC, arrived_ts DESC, message_id DESC
