-- uses: valid_readings
WITH windowed AS (
    SELECT *, to_timestamp((floor(epoch(reading_ts) / 900) - unnest(range(4))) * 900) AS window_start
    FROM valid_readings LEFT JOIN dim_location USING (location_id)
)
SELECT number_of_lanes, window_start, count(*) AS readings, sum(traffic_volume) AS total_volume,
       sum(traffic_speed * traffic_volume) / nullif(sum(traffic_volume), 0) AS weighted_speed
FROM windowed
GROUP BY ALL
