-- uses: valid_readings
SELECT location_id, to_timestamp(floor(epoch(reading_ts) / 3600) * 3600) AS window_start,
       count(*) AS readings, sum(traffic_volume) AS total_volume, avg(traffic_speed) AS mean_speed,
       min(traffic_speed) AS min_speed, count(*) FILTER (traffic_speed < 5) AS alerts
FROM valid_readings
WHERE arrived_ts BETWEEN reading_ts - INTERVAL 1 HOUR AND reading_ts + INTERVAL 1 HOUR
GROUP BY ALL
