-- uses: valid_readings
-- What stream_warehouse_load returns, without the ids that it may choose.
SELECT location_id, reading_ts, hour(timezone('UTC', reading_ts)) AS hour_of_day,
       isodow(timezone('UTC', reading_ts)) - 1 AS day_of_week, number_of_lanes, population_density,
       traffic_volume, traffic_speed, traffic_density, travel_time,
       delay_reduction, emission_levels, queue_length_reduction
FROM valid_readings LEFT JOIN dim_location USING (location_id)
WHERE location_id + delay_reduction + queue_length_reduction IS NOT NULL
