-- Each of "records" with the lowest id that matches it in each dimension.
SELECT *,
       (SELECT min(time_id) FROM dim_time member
        WHERE member.reading_ts IS NOT DISTINCT FROM record.reading_ts
          AND member.hour_of_day IS NOT DISTINCT FROM hour(timezone('UTC', record.reading_ts))
          AND member.day_of_week IS NOT DISTINCT FROM isodow(timezone('UTC', record.reading_ts)) - 1
       ) AS time_id,
       (SELECT min(weather_id) FROM dim_weather member
        WHERE member.weather_condition IS NOT DISTINCT FROM record.weather_conditions) AS weather_id,
       (SELECT min(incident_id) FROM dim_incident member
        WHERE member.incident_type IS NOT DISTINCT FROM record.traffic_incidents) AS incident_id,
       (SELECT min(location_id) FROM dim_location member
        WHERE member.number_of_lanes IS NOT DISTINCT FROM record.number_of_lanes
          AND member.population_density IS NOT DISTINCT FROM record.population_density) AS location_id,
       (SELECT min(congestion_id) FROM dim_congestion member
        WHERE member.congestion_level IS NOT DISTINCT FROM record.congestion_level) AS congestion_id
FROM records record
