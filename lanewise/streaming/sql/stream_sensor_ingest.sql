-- uses: checked_messages
SELECT message_id, route, reading_ts,
       traffic_volume, traffic_speed, traffic_density, travel_time,
       delay_reduction, emission_levels, queue_length_reduction,
       if(route = 'valid' AND traffic_speed < 5, 'Congestion: Low Speed', NULL) AS alert_type,
       if(route = 'malformed', payload, NULL) AS raw_payload
FROM checked_messages
