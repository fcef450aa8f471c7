-- The facts that have a time and a member in every dimension.
SELECT *,
       CAST(timezone('UTC', reading_ts) AS DATE) AS reading_date,
       CASE WHEN hour_of_day IN (7, 8, 9) THEN 'Morning Peak'
            WHEN hour_of_day IN (16, 17, 18) THEN 'Evening Peak'
            ELSE 'Off Peak'
       END AS peak_category
FROM fact_traffic
JOIN dim_time USING (time_id)
JOIN dim_weather USING (weather_id)
JOIN dim_incident USING (incident_id)
JOIN dim_location USING (location_id)
JOIN dim_congestion USING (congestion_id)
WHERE reading_ts IS NOT NULL
