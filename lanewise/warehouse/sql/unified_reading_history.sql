-- uses: valid_readings, legacy_readings
WITH readings (origin, reading_ts, location_id, traffic_volume, speed_kmh, traffic_density) AS (
    SELECT 'warehouse', reading_ts, location_id, traffic_volume, traffic_speed, traffic_density
    FROM fact_traffic JOIN dim_time USING (time_id)
    UNION ALL
    SELECT 'store', reading_ts, NULL, traffic_volume, traffic_speed, traffic_density
    FROM stream_store
    UNION ALL
    SELECT 'sensor', reading_ts, location_id, traffic_volume, traffic_speed, traffic_density
    FROM valid_readings
    UNION ALL
    SELECT 'legacy', reading_ts, location_id, traffic_volume, speed_kmh, traffic_density
    FROM legacy_readings
)
SELECT origin, timezone('UTC', reading_ts)::DATE AS reading_date, * EXCLUDE (origin)
FROM readings
WHERE reading_ts IS NOT NULL
