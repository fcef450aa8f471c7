-- uses: valid_readings
SELECT message_id, location_id, number_of_lanes, population_density, reading_ts,
       traffic_volume, traffic_speed, traffic_density, travel_time,
       delay_reduction, emission_levels, queue_length_reduction,
       'Congestion: Low Speed' AS alert_type
FROM valid_readings LEFT JOIN dim_location USING (location_id)
WHERE traffic_speed < 5
