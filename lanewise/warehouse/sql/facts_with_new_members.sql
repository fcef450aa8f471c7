-- uses: csv_records as records, resolved_records
-- What database_warehouse_load returns, without the ids that it may choose.
SELECT weather_id, incident_id, congestion_id,
       reading_ts, hour(timezone('UTC', reading_ts)) AS hour_of_day,
       isodow(timezone('UTC', reading_ts)) - 1 AS day_of_week,
       number_of_lanes, population_density,
       traffic_volume, traffic_speed, traffic_density, travel_time,
       delay_reduction, emission_levels, queue_length_reduction
FROM resolved_records
WHERE is_sound
  AND weather_id + incident_id + congestion_id + traffic_volume + traffic_speed + traffic_density
      + travel_time + delay_reduction + emission_levels + queue_length_reduction IS NOT NULL
