WITH members (dimension, id, content) AS (
    SELECT 'time', time_id, json_array(reading_ts, hour_of_day, day_of_week) FROM dim_time
    UNION ALL SELECT 'weather', weather_id, json_array(weather_condition) FROM dim_weather
    UNION ALL SELECT 'incident', incident_id, json_array(incident_type) FROM dim_incident
    UNION ALL SELECT 'location', location_id, json_array(number_of_lanes, population_density + 0.0)
              FROM dim_location
    UNION ALL SELECT 'congestion', congestion_id, json_array(congestion_level) FROM dim_congestion
), held AS (
    SELECT unnest(['time', 'weather', 'incident', 'location', 'congestion']) AS dimension,
           unnest([time_id, weather_id, incident_id, location_id, congestion_id]) AS id
    FROM fact_traffic
)
SELECT name AS dimension,
       (SELECT count(*) FROM members WHERE dimension = name) AS members,
       (SELECT count(*) - count(DISTINCT content) FROM members WHERE dimension = name) AS surplus_members,
       (SELECT count(*) FROM members ANTI JOIN held USING (dimension, id)
        WHERE dimension = name) AS unused_members,
       (SELECT count(*) FROM held WHERE dimension = name AND id IS NULL) AS null_id_facts,
       (SELECT count(id) FROM held ANTI JOIN members USING (dimension, id)
        WHERE dimension = name) AS orphan_facts,
       (SELECT count(*) FROM held SEMI JOIN members USING (dimension, id)
        WHERE dimension = name) AS matched_facts
FROM unnest(['time', 'weather', 'incident', 'location', 'congestion']) AS dimensions(name)
