-- uses: csv_records as records, resolved_records
-- What load_fact_table returns, without traffic_id.
WITH facts AS (
    SELECT time_id, weather_id, incident_id, location_id, congestion_id,
           traffic_volume, traffic_speed, traffic_density, travel_time,
           delay_reduction, emission_levels, queue_length_reduction
    FROM resolved_records
    WHERE is_sound
)
SELECT * FROM facts WHERE COLUMNS(*) IS NOT NULL
