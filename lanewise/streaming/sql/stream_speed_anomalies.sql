-- uses: valid_readings, timed_facts
WITH bands AS (
    SELECT hour, CASE WHEN hour IN (7, 8, 9) THEN 'Morning Peak'
                      WHEN hour IN (16, 17, 18) THEN 'Evening Peak'
                      ELSE 'Off Peak'
                 END AS peak_category
    FROM range(24) AS hours(hour)
), usual AS (
    SELECT location_id, peak_category, quantile_disc(traffic_speed, 0.5) AS usual_speed,
           count(*) AS history_rows
    FROM timed_facts JOIN bands ON bands.hour = hour(timezone('UTC', reading_ts))
    WHERE traffic_speed >= 0
    GROUP BY ALL
    HAVING count(*) >= 10
)
SELECT message_id, location_id, reading_ts, peak_category, traffic_speed, usual_speed, history_rows
FROM valid_readings
JOIN bands ON bands.hour = hour(timezone('UTC', reading_ts))
JOIN usual USING (location_id, peak_category)
WHERE traffic_speed < usual_speed / 2
