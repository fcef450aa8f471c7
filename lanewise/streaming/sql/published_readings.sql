-- uses: replayed_messages as sensor_messages, checked_messages
-- What publish_replay_files returns, without the payload, whose spelling is free.
SELECT file_name, element_no, reading_ts,
       traffic_volume, traffic_speed, traffic_density, travel_time,
       delay_reduction, emission_levels, queue_length_reduction
FROM checked_messages
