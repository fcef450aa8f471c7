-- uses: checked_messages
SELECT message_id, location_id, arrived_ts, reading_ts,
       traffic_volume, traffic_speed, traffic_density, travel_time,
       delay_reduction, emission_levels, queue_length_reduction
FROM checked_messages
WHERE route = 'valid'
