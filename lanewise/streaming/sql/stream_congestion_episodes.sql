-- uses: valid_readings
WITH marked AS (
    SELECT *, reading_ts - lag(reading_ts) OVER (PARTITION BY location_id ORDER BY reading_ts)
              > INTERVAL 15 MINUTE AS opens
    FROM valid_readings
    WHERE traffic_speed < 5 AND location_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY location_id ORDER BY reading_ts) AS episode_no
    FROM marked
)
SELECT location_id, min(reading_ts) AS start_ts, max(reading_ts) AS end_ts, count(*) AS alerts,
       min(traffic_speed) AS min_speed, avg(traffic_speed) AS mean_speed
FROM numbered
GROUP BY location_id, episode_no
