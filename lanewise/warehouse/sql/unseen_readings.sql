-- uses: wide_records
-- What incremental_warehouse_load returns, without traffic_id.
SELECT reading_ts, weather_conditions AS weather_condition, traffic_incidents AS incident_type,
       number_of_lanes, population_density, congestion_level,
       traffic_volume, traffic_speed, traffic_density, travel_time,
       delay_reduction, emission_levels, queue_length_reduction
FROM wide_records record
SEMI JOIN dim_weather ON dim_weather.weather_condition IS NOT DISTINCT FROM weather_conditions
SEMI JOIN dim_incident ON dim_incident.incident_type IS NOT DISTINCT FROM traffic_incidents
SEMI JOIN dim_congestion ON dim_congestion.congestion_level IS NOT DISTINCT FROM record.congestion_level
WHERE traffic_volume + traffic_speed + traffic_density + travel_time + delay_reduction
      + emission_levels + queue_length_reduction IS NOT NULL
EXCEPT
SELECT reading_ts, weather_condition, incident_type, number_of_lanes, population_density,
       congestion_level, traffic_volume, traffic_speed, traffic_density, travel_time,
       delay_reduction, emission_levels, queue_length_reduction
FROM fact_traffic
NATURAL JOIN dim_time
NATURAL JOIN dim_weather
NATURAL JOIN dim_incident
NATURAL JOIN dim_location
NATURAL JOIN dim_congestion
