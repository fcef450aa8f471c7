-- uses: repaired_messages as sensor_messages, checked_messages
SELECT message_id, element_no, location_id, reading_ts,
       traffic_volume, traffic_speed, traffic_density, travel_time,
       delay_reduction, emission_levels, queue_length_reduction
FROM checked_messages
WHERE route = 'valid'
