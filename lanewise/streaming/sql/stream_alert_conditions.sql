-- uses: valid_readings, report_rows
WITH recorded AS (
    SELECT DISTINCT ON (location_id, reading_ts) * FROM report_rows ORDER BY traffic_id DESC
)
SELECT alert.message_id, alert.location_id, alert.reading_ts, alert.traffic_speed, traffic_id,
       recorded.reading_ts AS recorded_ts, weather_condition, incident_type, congestion_level
FROM valid_readings alert
ASOF LEFT JOIN recorded
  ON recorded.location_id = alert.location_id AND recorded.reading_ts <= alert.reading_ts
WHERE alert.traffic_speed < 5
