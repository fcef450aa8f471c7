-- uses: csv_records
-- What build_warehouse returns, without traffic_id.
SELECT reading_ts, hour(timezone('UTC', reading_ts)) AS hour_of_day,
       isodow(timezone('UTC', reading_ts)) - 1 AS day_of_week,
       weather_conditions AS weather_condition, traffic_incidents AS incident_type,
       number_of_lanes, population_density, congestion_level,
       traffic_volume, traffic_speed, traffic_density, travel_time,
       delay_reduction, emission_levels, queue_length_reduction
FROM csv_records
WHERE is_sound
  AND weather_conditions IN ('Clear', 'Rain', 'Snow', 'Fog', 'Extreme')
  AND traffic_incidents IN ('No Incident', 'Minor', 'Major')
  AND congestion_level IN ('Low', 'Medium', 'High')
  AND traffic_volume + traffic_speed + traffic_density + travel_time + delay_reduction
      + emission_levels + queue_length_reduction IS NOT NULL
