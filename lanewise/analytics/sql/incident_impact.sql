-- uses: report_rows
WITH usable AS (
    SELECT * FROM report_rows WHERE traffic_speed >= 0 AND travel_time >= 0
), baselines AS (
    SELECT location_id, peak_category, avg(traffic_speed) AS speed, avg(travel_time) AS duration
    FROM usable
    WHERE weather_condition = 'Clear' AND incident_type = 'No Incident'
    GROUP BY ALL
)
SELECT weather_condition, incident_type, count(*) AS readings,
       avg(traffic_speed) AS mean_speed, avg(speed) AS baseline_speed,
       avg(travel_time) AS mean_travel_time, avg(duration) AS baseline_travel_time
FROM usable
JOIN baselines USING (location_id, peak_category)
WHERE weather_condition IS NOT NULL AND incident_type IS NOT NULL
GROUP BY ALL
