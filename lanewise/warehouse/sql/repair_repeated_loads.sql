SELECT min(traffic_id) AS traffic_id,
       coalesce(times.survivor, time_id) AS time_id,
       coalesce(weathers.survivor, weather_id) AS weather_id,
       coalesce(incidents.survivor, incident_id) AS incident_id,
       coalesce(locations.survivor, location_id) AS location_id,
       coalesce(levels.survivor, congestion_id) AS congestion_id,
       traffic_volume, traffic_speed, traffic_density, travel_time,
       delay_reduction, emission_levels, queue_length_reduction, count(*) AS copies
FROM fact_traffic
LEFT JOIN (
    SELECT time_id, min(time_id) OVER (PARTITION BY reading_ts, hour_of_day, day_of_week) AS survivor
    FROM dim_time) times USING (time_id)
LEFT JOIN (
    SELECT weather_id, min(weather_id) OVER (PARTITION BY weather_condition) AS survivor
    FROM dim_weather) weathers USING (weather_id)
LEFT JOIN (
    SELECT incident_id, min(incident_id) OVER (PARTITION BY incident_type) AS survivor
    FROM dim_incident) incidents USING (incident_id)
LEFT JOIN (
    SELECT location_id,
           min(location_id) OVER (PARTITION BY number_of_lanes, population_density) AS survivor
    FROM dim_location) locations USING (location_id)
LEFT JOIN (
    SELECT congestion_id, min(congestion_id) OVER (PARTITION BY congestion_level) AS survivor
    FROM dim_congestion) levels USING (congestion_id)
GROUP BY ALL
