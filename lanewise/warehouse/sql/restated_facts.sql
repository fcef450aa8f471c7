-- uses: wide_records as records, resolved_records
-- What replace_restated_days returns, without traffic_id.
WITH loadable AS (
    SELECT *
    FROM resolved_records
    WHERE reading_ts IS NOT NULL
      AND time_id + weather_id + incident_id + location_id + congestion_id IS NOT NULL
      AND traffic_volume + traffic_speed + traffic_density + travel_time + delay_reduction
          + emission_levels + queue_length_reduction IS NOT NULL
), deleted AS (
    SELECT traffic_id
    FROM fact_traffic
    JOIN dim_time USING (time_id)
    JOIN dim_location USING (location_id)
    SEMI JOIN loadable
      ON loadable.number_of_lanes IS NOT DISTINCT FROM dim_location.number_of_lanes
     AND loadable.population_density IS NOT DISTINCT FROM dim_location.population_density
     AND timezone('UTC', loadable.reading_ts)::DATE = timezone('UTC', dim_time.reading_ts)::DATE
)
SELECT traffic_id AS kept_id, * EXCLUDE (traffic_id)
FROM fact_traffic ANTI JOIN deleted USING (traffic_id)
UNION ALL BY NAME
SELECT time_id, weather_id, incident_id, location_id, congestion_id,
       traffic_volume, traffic_speed, traffic_density, travel_time,
       delay_reduction, emission_levels, queue_length_reduction
FROM loadable
