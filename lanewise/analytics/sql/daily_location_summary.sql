-- uses: report_rows
SELECT location_id, reading_date, count(*) AS readings,
       coalesce(sum(traffic_volume), 0) AS total_volume,
       coalesce(sum(emission_levels * traffic_volume), 0) AS total_emissions,
       avg(traffic_speed) AS mean_speed,
       count(*) FILTER (traffic_speed >= 0 AND traffic_speed < 5) AS slow_readings,
       count(*) FILTER (incident_type IN ('Minor', 'Major')) AS incident_readings,
       count(*) FILTER (congestion_level = 'High') AS high_readings
FROM report_rows
GROUP BY ALL
