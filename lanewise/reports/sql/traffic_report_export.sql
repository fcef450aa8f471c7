-- uses: report_rows
-- The measures go through text, so that their shortest decimal form is what gets rounded.
SELECT traffic_id, reading_ts, hour_of_day, peak_category, day_of_week, weather_condition,
       incident_type, number_of_lanes, population_density, congestion_level,
       traffic_volume, traffic_speed, traffic_density, travel_time,
       delay_reduction, queue_length_reduction, emission_levels,
       round(if(traffic_density = 0, NULL, traffic_volume / traffic_density)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
           AS vehicles_per_unit_density,
       round((emission_levels * traffic_volume)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
           AS total_emissions_estimate
FROM report_rows
