-- uses: wide_records as records, resolved_records
SELECT * EXCLUDE (reading_ts, time_id, weather_id, incident_id, location_id, congestion_id),
       concat_ws(',',
           if(time_id IS NULL, 'time', NULL),
           if(weather_id IS NULL, 'weather', NULL),
           if(incident_id IS NULL, 'incident', NULL),
           if(location_id IS NULL, 'location', NULL),
           if(congestion_id IS NULL, 'congestion', NULL),
           if(traffic_volume + traffic_speed + traffic_density + travel_time + delay_reduction
              + emission_levels + queue_length_reduction IS NULL, 'metric', NULL)) AS reasons
FROM resolved_records
WHERE reasons <> ''
