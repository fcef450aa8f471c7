-- uses: valid_readings
WITH RECURSIVE alerts AS (
    SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY arrived_ts, message_id) AS place,
           count(*) OVER (PARTITION BY location_id) AS total
    FROM valid_readings
    WHERE traffic_speed < 5 AND location_id IS NOT NULL
), sent AS (
    SELECT location_id, place, arrived_ts FROM alerts WHERE place = 1
    UNION ALL
    SELECT alerts.location_id, min(alerts.place), min(alerts.arrived_ts)
    FROM sent
    JOIN alerts ON alerts.location_id = sent.location_id
               AND alerts.arrived_ts >= sent.arrived_ts + INTERVAL 30 MINUTE
    GROUP BY alerts.location_id
)
SELECT message_id, location_id, arrived_ts, reading_ts, traffic_speed,
       coalesce(lead(place) OVER (PARTITION BY location_id ORDER BY place) - 1, total) - place AS held_back
FROM alerts SEMI JOIN sent USING (location_id, place)
