-- uses: report_rows
WITH RECURSIVE survivors AS (
    SELECT 1 AS step, traffic_id,
           [traffic_volume, traffic_speed, traffic_density, travel_time,
            delay_reduction, queue_length_reduction, emission_levels] AS metrics
    FROM report_rows
    WHERE traffic_volume + traffic_speed + traffic_density IS NOT NULL
    UNION ALL
    SELECT step + 1, traffic_id, metrics
    FROM (
        SELECT *, quantile_disc(metrics[step], 0.25) OVER () AS q1,
               quantile_disc(metrics[step], 0.75) OVER () AS q3
        FROM survivors
    )
    WHERE metrics[step] BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
)
SELECT traffic_id, reading_ts, location_id, traffic_volume, traffic_speed, traffic_density,
       travel_time, delay_reduction, queue_length_reduction, emission_levels
FROM report_rows
WHERE traffic_id IN (SELECT traffic_id FROM survivors WHERE step = 8)
